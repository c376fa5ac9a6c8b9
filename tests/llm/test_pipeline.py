from __future__ import annotations

import pytest

import corpus_pipeline
from milepost.llm import bpe
from milepost.llm.queries import RANKS_FILE
from milepost.llm.stretches import get_vocabulary_path
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    prose,
    with_extra_columns,
    make_docs_df,
)
from tests.support import assert_same_rows, frame

QUESTION = prose(99, 20)
CLEAN_DOCS = [(doc_id, prose(doc_id, 600)) for doc_id in range(1, 11)]


def write_data(spark, output_dir, docs, labels, items) -> str:
    with_extra_columns(make_docs_df(spark, docs), "kept").write.parquet(
        str(output_dir / "documents")
    )
    labels = frame(spark, "doc_id long, quality int, toxic int", labels)
    labels.write.parquet(str(output_dir / "labels"))
    frame(spark, "item_id long, text string", items).write.parquet(
        str(output_dir / "benchmark")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    # The low-quality text and the password are synthetic test data.
    dirty_docs = [
        (20, prose(20, 600).replace(" ", "### ")),
        (21, None),
        (22, CLEAN_DOCS[0][1]),
        (23, CLEAN_DOCS[1][1] + "the"),
        CLEAN_DOCS[2],
        (24, prose(24, 300) + QUESTION + prose(25, 300)),
        (26, prose(26, 600) + 'password = "not-a-real-one"'),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(1, 6)]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_data(
        spark, corpus_dir, CLEAN_DOCS + dirty_docs, labels, [(1, QUESTION)]
    )


def test_removes_injected_defects_and_keeps_clean_documents(spark, data):
    encoded_df = corpus_pipeline.run(spark, data)
    decoded_df = bpe.decode(
        encoded_df, bpe.BytePairCodec.from_file(get_vocabulary_path(RANKS_FILE))
    )
    expected = [*CLEAN_DOCS, (26, prose(26, 600) + 'password = "[REDACTED]"')]
    result_df = decoded_df.selectExpr(
        "doc_id", "string(decoded)", "is_lossless", "kept"
    )
    assert_same_rows(result_df, [(*row, True, "extra") for row in expected])


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("quality", 1),
        ("near_duplicates", 10),
        ("decontamination", 13),
        ("secrets", 13),
        ("tokens", 13),
    ],
)
def test_each_stage_handles_edge_cases_and_conflicting_columns(
    spark, data, name, rows_left
):
    rows = [(1, LONG_TEXT), *((None, text) for text in EDGE_CASE_TEXTS)]
    conflicting_columns = "kept", "component_id", "n_hit", "secrets", "n_tokens"
    docs_df = with_extra_columns(make_docs_df(spark, rows), *conflicting_columns)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data)
    assert result_df.toArrow().num_rows == rows_left
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data(spark, tmp_path, [], [], [])).collect()
        == []
    )
