"""Tests for license detection on held-out notices. The text surrounding the notices is synthetic."""

import random

import pytest

from lakelearn.llm.jobs import license_scan
from lakelearn.llm.licenses import fit_license_model, scan_licenses
from lakelearn.llm.tables import DOCUMENTS
from tests.llm.corpus import frame, make_edge_case_documents, generate_text
from tests.support import read_rows

UNSEEN_LICENSE_NOTICES = {
    "The code in this folder is provided under the MIT license; see LICENSE.": {"MIT"},
    "// SPDX-License-Identifier: Apache-2.0": {"Apache"},
    "We ship it under the GNU Lesser General Public License v2.1 or later": {"LGPL"},
    "OFFERED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE": {"AGPL"},
    "Covered by the GNU General Public License, version 2 only.": {"GPL"},
    "Text is shared under CC BY-SA 3.0, with further terms.": {"CC-BY-SA"},
    "Photo: Creative Commons Attribution 4.0 International": {"CC-BY"},
    "© 2031 Example Press. All Rights Reserved.": {"proprietary"},
    "Copyright 2031. All rights reserved. Use of this source code is governed by a BSD-style license.": {
        "proprietary",
        "BSD",
    },
    "Licensed under the Frobnitz Community License, version 7.": set(),
    "The general public has a right to a license.": set(),
    "Rights were reserved for all who studied under the MIT professor.": set(),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 40)} 📦\n{notice}\n{generate_text(rng, 9)}"
        for notice in UNSEEN_LICENSE_NOTICES
    ]
    long_text = (
        "a\n" * 20_000
        + f"{generate_text(rng, 50_000)} Released under the MIT License. {generate_text(rng, 20)}"
    )
    documents = [*enumerate(texts), (100, long_text), *make_edge_case_documents()]
    model = fit_license_model(
        frame(spark, [(i, generate_text(rng, 30)) for i in range(200)])
    )
    return dict(documents), scan_licenses(frame(spark, documents), model).collect()


@pytest.mark.parametrize("doc_id, notice", list(enumerate(UNSEEN_LICENSE_NOTICES)))
def test_detects_license_families_and_spans_in_unseen_notices(scanned, doc_id, notice):
    texts, rows = scanned
    confirmed = [finding for finding in dict(rows)[doc_id] if finding.confirmed]
    assert {finding.family for finding in confirmed} == UNSEEN_LICENSE_NOTICES[notice]
    assert all(
        texts[doc_id][finding.start : finding.end] == notice
        and 0 < finding.probability < 1
        for finding in confirmed
    )


def test_detects_notice_at_end_of_very_long_paragraph(scanned):
    assert [
        (finding.family, finding.confirmed) for finding in dict(scanned[1])[100]
    ] == [("MIT", True)]


def test_edge_case_rows_with_ids_are_reported_without_findings(scanned):
    expected = sorted(
        (doc_id, []) for doc_id, _ in make_edge_case_documents() if doc_id is not None
    )
    assert sorted(tuple(row) for row in scanned[1] if row.doc_id < 0) == expected


def test_job_detects_sample_notices_without_false_positives(spark, sample_dir):
    keyword_by_family = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    expected = {
        row["doc_id"]: ",".join(
            family
            for family, keyword in keyword_by_family.items()
            if keyword in row["text"].lower()
        )
        or "unknown"
        for row in read_rows(sample_dir, DOCUMENTS)
    }
    assert (
        dict(license_scan(spark, sample_dir).select("doc_id", "licenses").collect())
        == expected
    )
