from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from milepost.llm import quality
from milepost.sources.tables import read_table
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    spaced_words,
    with_extra_columns,
    make_docs_df,
)
from tests.support import assert_same_rows, frame, get_physical_plan, sample_data_dir

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = spaced_words(text)
    lines = [line for line in text.split("\n") if spaced_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def trigrams(text: str) -> list[bytes]:
    return [text.encode()[i : i + 3] for i in range(len(text.encode()) - 2)]


def test_metrics_match_brute_force_and_are_sole_filter_without_trusted_set(spark):
    threshold_text = "a b c d e " + prose(1, 40) + "a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        threshold_text,
        threshold_text.replace(" ", "", 7),
        prose(2, 10),
    ]
    docs_df = documents(spark, texts)
    rows = collect_sorted_by_id(
        quality.assess_quality(docs_df, quality.fit(docs_df, documents(spark, [])))
    )
    assert [tuple(map(row.get, METRIC_COLUMNS)) for row in rows] == [
        reference_metrics(t or "") for t in texts
    ]
    assert all(
        row["log_ratio"] == 0 and row["kept"] != row["base_failed"] for row in rows
    )


def test_score_is_mean_log_ratio_of_trusted_and_raw_multinomials(spark):
    trusted_texts = [prose(seed, 60) for seed in range(4)]
    # Includes texts deliberately corrupted for the test.
    texts = [
        *trusted_texts,
        prose(5, 60),
        trusted_texts[0].upper(),
        trusted_texts[1].replace(" ", " | "),
        "ab",
        "",
    ]
    raw, trusted = (
        Counter(g for text in corpus for g in trigrams(text))
        for corpus in (texts, trusted_texts)
    )
    scale = trusted.total() / raw.total()

    def score(text: str) -> float:
        ratios = [
            math.log((trusted[g] + 1) / (raw[g] * scale + 1)) for g in trigrams(text)
        ]
        return sum(ratios) / max(len(ratios), 1)

    docs_df = documents(spark, texts)
    model = quality.fit(
        docs_df, documents(spark, trusted_texts), quality.HashedNgrams(bits=22)
    )
    rows = collect_sorted_by_id(quality.assess_quality(docs_df, model))
    assert [row["log_ratio"] for row in rows] == pytest.approx(
        list(map(score, texts)), abs=1e-5
    )
    assert [row["kept"] for row in rows] == [True] * 5 + [False] * 4


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predictions_match_held_out_labels(spark, scale):
    docs_df, labels_df = (
        read_table(spark, sample_data_dir(scale), name)
        for name in ("documents", "labels")
    )
    model = quality.fit(
        docs_df,
        quality.select_trusted_documents(docs_df, labels_df.filter("doc_id % 2 = 0")),
    )
    held_out_df = quality.assess_quality(docs_df, model).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    by_label = held_out_df.filter("NOT base_failed").groupBy("quality")
    keep_rates_df = by_label.agg(avg(col("kept").cast("int")))
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_trusted_set_is_bounded_and_requires_positive_label(spark):
    labels = [
        (0, 1, 0),
        *[(1, 1, None)] * 2,
        (2, 1, 1),
        (3, 0, 0),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels = frame(spark, "doc_id bigint, quality int, toxic int", labels)
    docs_df = with_extra_columns(documents(spark, "abcde"), "quality")
    assert_same_rows(
        quality.select_trusted_documents(docs_df, labels).select("doc_id"), [(0,), (1,)]
    )
    assert quality.select_trusted_documents(docs_df, labels, most=1).count() == 1


def test_labels_are_deduplicated_and_negative_label_takes_precedence(spark):
    rows = [(0, 1, 0), (1, 1, 0), (1, None, None)] * 5
    rows += [(2, 1, 0), (2, 1, 1), (3, 1, 0), (3, 0, 0)]
    labels_df = frame(spark, "doc_id long, quality int, toxic int", rows)
    for max_docs in (2, 100):
        trusted_df = quality.select_trusted_documents(
            documents(spark, "abcd"), labels_df, max_docs
        )
        assert sorted(row.doc_id for row in trusted_df.collect()) == [0, 1]


def test_drop_low_quality_preserves_other_rows_and_columns(spark):
    rows = [
        (None, prose(1, 30)),
        (1, prose(2, 30)),
        (1, prose(2, 30)),
        (2, None),
        (3, "short"),
    ]
    docs_df = with_extra_columns(make_docs_df(spark, rows), "kept", "n_words")
    filtered_df = quality.drop_low_quality(docs_df, quality.fit(docs_df, docs_df))
    assert_same_rows(
        filtered_df, [(*row, "extra", "extra", "extra") for row in rows[:3]]
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        quality.assess_quality(docs_df, quality.fit(docs_df, docs_df)).collect() == []
    )
