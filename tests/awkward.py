"""Small test tables with a high density of edge cases: nulls, NaN, duplicates, ties, negative
ids, boundary values and a heavily skewed key.

All texts, names and labels are synthetic.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from lakelearn.sources import tables
from tests.support import START, write_table

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
WORDS = [
    "ka",
    "KA",
    "lo",
    "mi",
    "nu",
    "pé",
    "pé",
    "ro",
    "su",
    "ß",
    "да",
    "ДА",
    "カリ",
    "ｚ",
    "𠀋",
]
TOPICS = ["billing", "Billing", "a.b`c'd", "", "ｚ", "𠀋", None]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for table, generate_rows in {
        tables.MEMBERS: _generate_members,
        tables.TICKETS: _generate_tickets,
        tables.TOPIC_CORRECTIONS: _generate_corrections,
        tables.DOCUMENTS: _generate_documents,
        tables.FEATURE_VECTORS: _generate_feature_vectors,
        tables.PROBE_VECTORS: _generate_probes,
        tables.EMBEDDINGS: _generate_embeddings,
        tables.PRODUCTS: _generate_products,
        tables.BASKET_LINES: _generate_basket_lines,
        tables.PREDICTION_LOG: _generate_predictions,
        tables.OUTCOMES: _generate_outcomes,
        tables.CUSTOMER: _generate_customers,
        tables.PART: _generate_parts,
        tables.LINEITEM: _generate_line_items,
        tables.EVENTS: _generate_events,
    }.items():
        rows = list(generate_rows(rng))
        if table.identity:
            rows += rng.choices(rows, k=len(rows) // 5) + [rows[len(rows) // 2]] * (
                len(rows) // 2
            )
        rng.shuffle(rows)
        write_table(folder, table, rows)


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _text(rng: random.Random) -> str | None:
    words = [*rng.choices(WORDS, k=rng.randrange(7)), "x" * rng.randrange(1, 60)]
    text = "".join(
        word + rng.choice([" ", "\n", " ", "7", "-", "_", "📦"]) for word in words
    )
    return _maybe_inject_edge_case(
        rng,
        text,
        [None, "", " 42 ?", "ka lo", "KA, lo!", "lo ka", "kalo", "ka mi " * 3000],
        0.3,
    )


def _generate_vector(rng: random.Random, width: int) -> list | None:
    centre = rng.choice([-4.0, 0.0, 4.0])
    vector = [
        round(rng.gauss(centre * (i % 3 - 1), 1 + i / 10), 3) for i in range(width)
    ]
    edge_cases = [
        None,
        [],
        vector[1:],
        [*vector, 1.0],
        *([*vector[1:], value] for value in MISSING_VALUES),
        [0.0] * width,
    ]
    return _maybe_inject_edge_case(
        rng, _maybe_inject_edge_case(rng, vector, [[0.1] * width], 0.3), edge_cases
    )


def _generate_members(rng: random.Random):
    for member_id in range(-100, 300):
        visits = rng.randrange(20)
        yield (
            member_id,
            rng.choice(["basic", "Basic", " basic", "", None]),
            _maybe_inject_edge_case(
                rng,
                rng.choice(["ｚ", "𠀋", "north"]),
                [f"rare{i}" for i in range(60)],
                0.4,
            ),
            _maybe_inject_edge_case(rng, rng.randrange(18, 90), [None, -1]),
            None,
            _maybe_inject_edge_case(rng, visits, [None]),
            _maybe_inject_edge_case(rng, 2, [None]),
            _maybe_inject_edge_case(rng, rng.uniform(5, 80), MISSING_VALUES),
            _maybe_inject_edge_case(rng, rng.expovariate(0.2), MISSING_VALUES),
            _maybe_inject_edge_case(rng, 0.1, MISSING_VALUES),
            _maybe_inject_edge_case(
                rng, int(rng.random() * 20 > visits), [None, 2, -1]
            ),
            _maybe_inject_edge_case(
                rng, 10.0 * visits + rng.gauss(0, 20), MISSING_VALUES
            ),
        )


def _generate_tickets(rng: random.Random):
    for ticket_id in range(-40, 110):
        opened_at = START.replace(month=rng.choice([1, 2, 3, 6]), day=1) + timedelta(
            days=rng.choice([0, 0, 9, 27.99])
        )
        received_at = opened_at + timedelta(days=rng.choice([0, 0, 0, 4, 70, -2]))
        member_id = rng.choice([None, 7, 7, rng.randrange(-20, 20)])
        topic = "only once" if ticket_id == 5 else rng.choice(TOPICS)
        yield ticket_id, member_id, _maybe_inject_edge_case(
            rng, opened_at, [None]
        ), received_at, _text(rng), topic


def _generate_corrections(rng: random.Random):
    for correction_id in range(90):
        ticket_id = rng.choice([3, rng.randrange(-50, 120)])
        yield correction_id, ticket_id, START + timedelta(
            days=rng.randrange(3)
        ), rng.choice([*TOPICS, "new"])


def _generate_documents(rng: random.Random):
    for doc_id in range(-30, 90):
        yield doc_id, _text(rng), (
            "only once"
            if doc_id == 10
            else rng.choice(["en", "en", "EN", "ｚ", "𠀋", None])
        )


def _generate_feature_vectors(rng: random.Random):
    for vector_id in range(-60, 240):
        yield vector_id, START, _generate_vector(rng, 32), rng.choice(
            [-3, 0, 0, 1, 7, None]
        )
    yield 1000, START, [1.0] * 32, 99


def _generate_probes(rng: random.Random):
    for probe_id in range(-5, 20):
        yield probe_id, _generate_vector(rng, 32)


def _generate_embeddings(rng: random.Random):
    for vec_id in range(-30, 90):
        yield vec_id, _generate_vector(rng, 64), rng.choice([-1, 0, 5, None])


def _generate_products(rng: random.Random):
    for product_id in range(-2, 14):
        price = _maybe_inject_edge_case(rng, 10.0, [*MISSING_VALUES, 0.0])
        yield product_id, _maybe_inject_edge_case(
            rng, f" Item {product_id}", [None]
        ), rng.choice(["a", "a", "A", "b", None]), price


def _generate_basket_lines(rng: random.Random):
    for basket_id in range(-40, 160):
        product_ids = rng.choice([[], [1, 2], [1, 2, 3, 14], [-1, 4]]) + rng.choices(
            range(-2, 17), k=rng.randrange(1, 4)
        )
        if basket_id == 11:
            product_ids = list(range(300))
        for line_no, product_id in enumerate(product_ids):
            # The Saturday before the US DST transition, the last second of a Sunday and the first second of a Monday.
            sold_at = START + timedelta(days=rng.choice([61.5, 63 - 1 / 86400, 63]))
            yield (
                basket_id,
                line_no,
                _maybe_inject_edge_case(rng, basket_id % 3, [9], 0.05),
                _maybe_inject_edge_case(rng, product_id, [None], 0.08),
                _maybe_inject_edge_case(
                    rng, rng.randrange(1, 3), [None, 0, -1, 96], 0.08
                ),
                _maybe_inject_edge_case(
                    rng,
                    7.7 if product_id == 2 else rng.choice([5.0, 7.7, 10.0]),
                    [*MISSING_VALUES, 0.0, 999.0],
                ),
                _maybe_inject_edge_case(rng, sold_at, [None], 0.05),
                sold_at
                + timedelta(
                    seconds=rng.choice([1, 1, 84_600, 86_400, 86_401, 900_000])
                ),
            )


def _generate_predictions(rng: random.Random):
    for request_id in range(-20, 100):
        served_at = START + timedelta(days=60 + request_id % 3)
        for model in rng.sample(["first", "First", "second", ""], rng.randrange(1, 4)):
            score = _maybe_inject_edge_case(
                rng,
                rng.choice([0.0, -0.0, 0.5, 1.0, rng.random()]),
                [*MISSING_VALUES, -1.0, 1.5],
            )
            predicted = rng.choice(
                ["fraud", "fraud", "genuine", "Fraud", "unsure", None]
            )
            yield request_id, model, served_at, served_at, predicted, score
    yield 500, "never judged", START, START, "fraud", 0.5
    yield 501, "only fraud", START, START, "fraud", 0.5
    yield 502, "only genuine", START, START, None, 0.5


def _generate_outcomes(rng: random.Random):
    for outcome_id in range(220):
        request_id = rng.choice([4, rng.randrange(-25, 105), rng.randrange(-25, 105)])
        delay = timedelta(seconds=rng.choice([-1, 0, 0, 3600, 604_800, 604_801]))
        actual = rng.choice(
            ["fraud", "fraud", "genuine", "genuine", "abuse", "unjudged", None]
        )
        yield outcome_id, request_id, START + timedelta(
            days=60 + request_id % 3
        ) + delay, actual
    yield 501, 501, START, "fraud"
    yield 502, 502, START, "genuine"


def _generate_customers(rng: random.Random):
    for key in range(-20, 60):
        yield key, _maybe_inject_edge_case(rng, rng.uniform(-999, 9999), MISSING_VALUES)


def _generate_parts(rng: random.Random):
    for key in range(20):
        yield key, rng.choice(["Brand#1", "brand#1", "Brand#2", "ｚ", "𠀋", "", None])


def _generate_line_items(rng: random.Random):
    for _ in range(400):
        supplier_key = rng.choice([None, 1, 1, 2, 3, 4])
        quantity = 0.1 if supplier_key == 2 else float(rng.randrange(1, 50))
        price = 0.3 if supplier_key == 3 else 1e6 + 3 * quantity + rng.gauss(0, 5)
        part_key = _maybe_inject_edge_case(rng, rng.randrange(22), [None])
        yield rng.randrange(100), part_key, supplier_key, _maybe_inject_edge_case(
            rng, quantity, MISSING_VALUES
        ), _maybe_inject_edge_case(rng, price, MISSING_VALUES)
    yield 1, 1, 5, 1.0, 1.0
    yield 1, 1, 6, None, 1.0


def _generate_events(rng: random.Random):
    for _ in range(400):
        event_time = START + timedelta(
            days=rng.randrange(2), seconds=rng.choice([0, 1, 2, 86_399])
        )
        user_id = _maybe_inject_edge_case(
            rng, rng.randrange(-10, 10), [None, 3, 3], 0.4
        )
        yield user_id, _maybe_inject_edge_case(rng, event_time, [None]), rng.choice(
            ["view", "view", "View", "", None]
        )
