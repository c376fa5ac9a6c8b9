from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from milepost.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from milepost.llm.queries import benchmark_overlap, get_reference_sql
from milepost.llm.wu_manber import WuManber
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    reference_words,
    prose,
    with_extra_columns,
    make_docs_df,
)
from tests.support import (
    assert_same_rows,
    frame,
    get_physical_plan,
    run_sql,
    sample_data_dir,
)

QUESTION = prose(1, 14)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper().replace("É", "é")),
    (9, QUESTION),
    (3, "two words"),
    (4, "straße 日本語のテキスト"),
    (None, "same words again same"),
    (5, None),
    (6, "?!"),
    (7, "trailing same"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, "item_id bigint, text string", items)


def brute_force(text, items, ngram_size=10):
    words = reference_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_words(item)
        size = min(len(item), ngram_size)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 150])
def test_hits_match_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        f"é {QUESTION}{QUESTION} x {QUESTION[:40]}",
        f"{LONG_TEXT} {QUESTION}",
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark(spark), 10, block_bytes)
    )
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        hit_positions = [
            i for span in row["word_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], hit_positions, row["items"]) == brute_force(
            text, BENCHMARK_ITEMS
        )
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        matched_text = " ".join(
            text[span["start"] : span["end"]] for span in row["spans"]
        )
        words = reference_words(text)
        assert reference_words(matched_text) == [words[i] for i in hit_positions]
    assert rows[-1]["items"] == ["10", "9"]


def test_does_not_match_across_document_boundaries(spark):
    docs_df = documents(spark, ["x two", "words y"] * 3)
    assert drop_contaminated(docs_df, benchmark(spark)).count() == 6


def test_drop_contaminated_preserves_other_rows_and_columns(spark):
    rows = [
        (None, None),
        (1, "fine"),
        (1, "fine"),
        (None, QUESTION),
        (2, "TWO, words!"),
    ]
    docs_df = with_extra_columns(make_docs_df(spark, rows), "n_hit", "spans")
    clean_df = drop_contaminated(docs_df, with_extra_columns(benchmark(spark), "size"))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df, [(*row, "extra", "extra", "extra") for row in rows[:3]])
    assert "Exchange" not in get_physical_plan(clean_df)


def test_result_columns_overwrite_conflicting_input_columns(spark):
    result_df = find_contamination(
        with_extra_columns(documents(spark, [QUESTION]), "N_HIT"), benchmark(spark)
    )
    assert result_df.select("n_hit", "`odd.na``me`").first() == (14, "extra")


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(documents(spark, [QUESTION]), benchmark(spark, []))
    assert result_df.select("n_words", "n_hit", "items").first() == (14, 0, [])


@given(st.integers(1, 5), st.integers(0, 600), st.randoms(use_true_random=True))
def test_wu_manber_finds_all_occurrences(length, size, rng: random.Random):
    patterns = sorted({tuple(rng.choices(range(3), k=length)) for _ in range(12)})
    symbols = rng.choices(range(-1, 3), k=size)
    expected = {
        (start, patterns.index(window))
        for start in range(size)
        if (window := tuple(symbols[start : start + length])) in patterns
    }
    matches = list(zip(*WuManber(np.array(patterns)).search(np.array(symbols, int))))
    assert sorted(matches) == sorted(expected)


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(0)
    matcher = WuManber(rng.integers(0, 5000, (2000, 10)))
    assert len(matcher.candidates(rng.integers(0, 5000, 100_000))) < 1000


def test_benchmark_overlap_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.001")
    expected = run_sql(get_reference_sql("benchmark_overlap"), data_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, data_dir), expected)
