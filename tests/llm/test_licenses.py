from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from milepost.llm.license_rules import RULES, Rule
from milepost.llm.licenses import scan_licenses
from milepost.llm.queries import document_licenses
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    reference_words,
    with_extra_columns,
    make_docs_df,
)
from tests.support import get_physical_plan

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache\n * License, Version 2.0": ["apache-2.0"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License": ["lgpl"],
    "the GNU General Public License as published by\n# the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version.": [
        "gpl-3.0-or-later"
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/2.5/": ["cc-by-nc-sa"],
    "This is not licensed under the MIT license.": [],
    "Copyright (c) 2020 Nobody. All rights reserved.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "Dual-licensed: GPLv3 or MPL 2.0": ["dual-licensed", "gpl-3.0", "mpl-2.0"],
    "By contrast, the GNU General Public License is intended to guarantee your freedom to share "
    "and change all versions of a program": ["gpl-3.0"],
    "By contrast, the GNU General Public License is intended to guarantee your freedom to share "
    "and change free software": ["gpl-2.0"],
    'subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
    "except in compliance with the License.": ["mpl-1.1"],
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Affero '
    "General Public License, Version 3.0, or any later versions of those licenses.": [],
    "bound by section 3 of the GNU GPL.\n\n2. Conveying Modified Versions.": [],
    "Permit licenses mit licensee, admit license, mit license": [],
}
BASELINE_RULES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def brute_force(text, rules):
    """Apply every rule without the keyword prefilter and resolve overlapping matches pairwise."""
    normalized = "".join(f" {word}" for word in reference_words(text)) + " "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]
    outermost = [
        (start, end, rule)
        for start, end, rule in detections
        if not any(
            s <= start and end <= e and (e - s, -r) > (end - start, -rule)
            for s, e, r in detections
        )
    ]
    unsuppressed = [
        (start, end, rule)
        for start, end, rule in outermost
        if not any(s < end and start < e and r < rule for s, e, r in outermost)
    ]
    return sorted(
        (*detection, detection not in unsuppressed) for detection in detections
    )


def sorted_detections(row):
    return sorted(
        (d["start"], d["end"], d["rule"], d["suppressed"]) for d in row["detections"]
    )


def test_assigns_most_specific_labels_to_notices(spark):
    texts = [*NOTICES, " ".join(NOTICES), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [row["labels"] for row in rows[: len(NOTICES)]] == list(NOTICES.values())
    assert [sorted_detections(row) for row in rows] == [
        brute_force(text, RULES) for text in texts
    ]
    assert all(
        (0 < row["score"] <= 1) if row["labels"] else row["score"] == 0 for row in rows
    )


def test_priority_and_containment_match_brute_force(spark):
    patterns = ["a b", "b c a", "a b c", "c", "b c a", "a(?: a)+", "c c b"]
    rules = [Rule(pattern, (pattern[0],), pattern, 0.5) for pattern in patterns]
    texts = [
        " ".join("abc"[n // 3**position % 3] for position in range(7))
        for n in range(3**7)
    ]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts), rules))
    assert [sorted_detections(row) for row in rows] == [
        brute_force(text, rules) for text in texts
    ]


def test_every_rule_match_contains_a_rule_keyword():
    assert len(RULES) > 200
    for rule in RULES:

        @settings(
            max_examples=12,
            database=None,
            deadline=None,
            suppress_health_check=HealthCheck,
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_has_keyword(match: str) -> None:
            assert set(match.split(" ")) & set(rule.keywords), rule

        assert_has_keyword()


def test_document_licenses_reports_all_baseline_matches(spark, tmp_path):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        LONG_TEXT + "MIT/license; general PUBLIC license " * 20_000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for text, row in zip(
        texts,
        collect_sorted_by_id(document_licenses(spark, str(tmp_path))),
        strict=True,
    ):
        words = reference_words(text)
        labels_by_position = {
            start: BASELINE_RULES[phrase]
            for start in range(len(words))
            for size in (2, 3)
            if (phrase := " ".join(words[start : start + size])) in BASELINE_RULES
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert row["first_word"] == min(labels_by_position, default=None)
        assert row["last_word"] == max(labels_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))


def test_null_ids_conflicting_columns_and_empty_tables(spark):
    docs_df = with_extra_columns(
        make_docs_df(spark, [(None, "MIT license")] * 2), "labels", "rule", "x"
    )
    scanned_df = scan_licenses(docs_df)
    assert (
        scanned_df.select("doc_id", "labels", "rule").collect()
        == [(None, ["mit"], "extra")] * 2
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
    assert scan_licenses(documents(spark, [])).collect() == []
