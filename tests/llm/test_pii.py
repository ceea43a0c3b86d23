"""Tests for PII detection, checking seed matches against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from lakelearn.llm.jobs import personal_data
from lakelearn.llm.pii import find_personal_data
from lakelearn.llm.tables import DOCUMENTS
from tests.llm.corpus import index_texts_by_id, frame, make_edge_case_documents
from tests.support import assert_same_rows, read_rows, write_table


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_seeds(text: str) -> list[str]:
    matches = [
        (kind, match)
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, match in sorted(matches, key=lambda pair: pair[1].start())
    ]


def test_job_reports_exactly_the_leftmost_valid_matches(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *" .-_@+(📦é\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "256",
        "000000000007",
        "1.2.3.4",
    ]
    fragments += ["4111111111111111", "+1 555 010"]
    fuzzed_documents = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for i in range(-600, 0)
    ]
    documents = [
        *fuzzed_documents,
        (-999, None),
        *((row["doc_id"], row["text"]) for row in read_rows(sample_dir, DOCUMENTS)),
    ]
    report = {
        row.doc_id: row
        for row in personal_data(
            spark, write_table(tmp_path, DOCUMENTS, documents)
        ).collect()
    }
    assert len(report) == len(documents)
    for doc_id, text in index_texts_by_id(documents).items():
        seeds, row = find_reference_seeds(text), report[doc_id]
        assert [span for span in row.spans.split(",") if span in seeds] == seeds, text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(seeds).encode()).hexdigest()
        ), text
        assert list(row[1:5]) == [
            sum(seed.startswith(kind) for seed in seeds) for kind in REFERENCE_FORMATS
        ]
        assert doc_id < 0 or row.spans == ",".join(seeds)


def test_confidence_propagates_from_seeds_through_patterns_to_unseen_identifiers(spark):
    texts = [f"Ring me: +1 202 555 01{i:02d}." for i in range(16)]
    # Confidence propagates from the seeds to "ring me", then to these numbers, to "fax", and to one more number.
    texts += [f"📦 ring me 555-02{i:02d}, fax 555-02{i:02d}" for i in range(5)] + [
        "Fax: 555-0999"
    ]
    texts += [f"mailbox user{i}@example.com" for i in range(5)] + [
        "mailbox jo[at]example[dot]org"
    ]
    # A common word gains no confidence from seeds, and a rare word gains none from duplicates of a single seed.
    negative_examples = [
        f"the 192.0.2.{i} and the ka and the lo and the mi" for i in range(9)
    ] + ["the 2031-01-06"]
    negative_examples += ["host 192.0.2.200"] * 40 + ["host 77777777", "host 88888888"]
    spans = find_personal_data(
        frame(spark, enumerate(texts + negative_examples))
    ).collect()
    assert all(
        (texts + negative_examples)[span.doc_id][span.start : span.end] == span.value
        for span in spans
    )
    phone_numbers = [("phone", f"555-02{i:02d}") for i in range(5)]
    expected = [
        *phone_numbers,
        *phone_numbers,
        ("phone", "555-0999"),
        ("email", "jo[at]example[dot]org"),
    ]
    assert_same_rows(
        [(span.kind, span.value) for span in spans if not span.is_seed], expected
    )


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    long_prefixes = [
        "7" * 100_000,
        "7 " * 50_000,
        "7," * 100_000,
        "a" * 100_000,
        "a." * 50_000 + "a",
    ]
    documents = [
        *make_edge_case_documents(),
        *enumerate(f"{prefix} , a@example.com" for prefix in long_prefixes),
        *[(9, "192.0.2.1")] * 2,
    ]
    spans_df = find_personal_data(
        frame(spark, [*documents, (None, "192.0.2.1")])
    ).select("doc_id", "kind", "start")
    assert_same_rows(
        spans_df.collect(),
        [
            (9, "ip", 0),
            *((i, "email", len(prefix) + 3) for i, prefix in enumerate(long_prefixes)),
        ],
    )
