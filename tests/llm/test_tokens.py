"""Compare token counts, token shards and BPE with reference libraries run on unsplit texts."""

from __future__ import annotations

import base64
import hashlib
import zlib
from functools import cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer

from milepost.llm import bpe, queries
from milepost.llm.stretches import SPLIT_PATTERN, get_vocabulary_path
from milepost.llm.texts import TextBatch
from milepost.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_tokens,
    concat_text_fields,
    line_sections,
)
from milepost.llm.token_shards import Shard, write_token_store
from milepost.llm.tokenizer import BatchTokenizer
from milepost.llm.wavelet import WaveletMatrix
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    with_extra_columns,
    make_docs_df,
)
from tests.support import assert_same_rows, frame, get_physical_plan

TEXTS = [*EDGE_CASE_TEXTS, LONG_TEXT, "a" * 5000]
TRICKY_TEXT = st.text(st.sampled_from("  \n\t\r'stlA1.!é語🙂 \u0085 　\x1c€«"))


@cache
def library(name: str = queries.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoded(text: str | None, name: str = queries.TOKENIZER_FILE) -> Encoding:
    return library(name).encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def batch_tokenizer() -> BatchTokenizer:
    return BatchTokenizer(
        Path(get_vocabulary_path(queries.TOKENIZER_FILE)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec.from_file(get_vocabulary_path(queries.RANKS_FILE))


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(get_vocabulary_path(queries.RANKS_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    documents(spark, TEXTS).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        TRICKY_TEXT | st.text(st.characters(max_codepoint=0x7FF)), max_size=4
    )
)
@example(texts=["\n\n", "1", "end  ", "", "next\r\n", "x"])
def test_chunked_encoding_matches_full_text_encoding(
    batch_tokenizer, codec, by_ranks, texts
):
    batch = TextBatch.of(pa.array(texts, pa.string()))
    tokens = batch_tokenizer.encode(batch)
    actual = [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:])[:-1]]
    assert actual == [encoded(text).ids for text in texts]
    starts = accumulate(map(len, texts), initial=0)
    spans = [
        (a + start, b + start)
        for text, start in zip(texts, starts)
        for a, b in encoded(text).offsets
    ]
    assert list(zip(*batch_tokenizer.spans(batch)[:2])) == spans
    assert codec.encode(batch).to_pylist() == list(map(by_ranks.encode_ordinary, texts))
    assert codec.decode(codec.encode(batch)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_tokenization_matches_reference_across_unicode_scripts(
    batch_tokenizer, codec, by_ranks
):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 61),
    ]
    text = "".join(
        f" {chr(code_point)}'s a{chr(code_point)}a" for code_point in code_points[::3]
    )
    batch = TextBatch.of(pa.array([text]))
    assert batch_tokenizer.encode(batch).ids.tolist() == encoded(text).ids
    assert codec.encode(batch).to_pylist() == [by_ranks.encode_ordinary(text)]


class TestCounts:
    @pytest.mark.parametrize(
        "rule, name",
        [
            *((rule, queries.TOKENIZER_FILE) for rule in ATTRIBUTION_RULES),
            ("last_char", "word_bpe_49k.json"),
        ],
    )
    def test_section_counts_match_reference_token_offsets(self, spark, rule, name):
        bounds = [(s, s + n) for s in range(-1, 60) for n in (0, 1, 2, 7)] + [
            (None, None),
            (9, 2),
        ]
        sections = [{"name": None, "start": start, "end": end} for start, end in bounds]
        schema = "doc_id long, text string, sections array<struct<name:string, start:int, end:int>>"
        docs_df = frame(
            spark,
            schema,
            [(i, text, sections) for i, text in enumerate(EDGE_CASE_TEXTS)],
        )
        get_attribution_offset = {
            "first_char": lambda a, b: a,
            "middle_char": lambda a, b: (a + b - 1) // 2,
            "last_char": lambda a, b: b - 1,
        }[rule]
        for row in collect_sorted_by_id(
            count_tokens(docs_df, col("sections"), get_vocabulary_path(name), rule)
        ):
            spans = encoded(row["text"], name).offsets
            assert row["n_tokens"] == row["sections"][-2]["n_tokens"] == len(spans)
            for section in row["sections"]:
                start, end = section["start"], section["end"]
                overlap_ratios = [
                    max(min(b, end) - max(a, start), 0) / (b - a) for a, b in spans
                ]
                assert section["n_tokens"] == sum(
                    start <= get_attribution_offset(*span) < end for span in spans
                )
                assert section["n_crossing"] == sum(
                    0 < ratio < 1 for ratio in overlap_ratios
                )
                assert section["token_share"] == pytest.approx(sum(overlap_ratios))

    def test_per_line_token_counts_sum_to_document_total(self, spark, odd_data):
        lines_df = queries.tokens_per_line(spark, odd_data)
        totals_df = lines_df.groupBy("doc_id", "doc_tokens").agg(
            F.sum("n_tokens"),
            F.sum("token_share"),
            F.max("end"),
            count_if(col("name") == "title"),
        )
        token_counts = [len(encoded(text)) for text in TEXTS]
        expected = [
            (i, n, n, float(n), len(TEXTS[i] or ""), 1)
            for i, n in enumerate(token_counts)
        ]
        assert_same_rows(totals_df, expected)

    def test_concatenated_fields_are_encoded_as_one_text(self, spark):
        schema = "title string, note string, text string"
        df = frame(spark, schema, [("Hello", None, "world")] * 2)
        concat_df = concat_text_fields(
            with_extra_columns(df, "n_tokens"), ["title", "note", "text"], " "
        )
        counts_df = count_tokens(
            concat_df, col("sections"), get_vocabulary_path(queries.TOKENIZER_FILE)
        )
        actual_df = counts_df.select(
            "text", "n_tokens", "sections.n_tokens", "sections.n_crossing"
        )
        assert actual_df.collect() == [("Hello  world", 3, [1, 0, 1], [0, 0, 1])] * 2
        assert get_physical_plan(counts_df).count("ArrowEvalPython") == 1

    def test_handles_null_sections_and_empty_input(self, spark):
        tokenizer_path = get_vocabulary_path(queries.TOKENIZER_FILE)
        counts_df = count_tokens(
            make_docs_df(spark, [(None, "a b")]), lit(None), tokenizer_path
        )
        assert counts_df.collect() == [(None, "a b", 2, [])]
        assert (
            count_tokens(
                documents(spark, []), line_sections(), tokenizer_path
            ).collect()
            == []
        )


class TestShards:
    @pytest.mark.parametrize(
        "size, top", [(0, 1), (1, 1), (512, 2), (1025, 300), (140_000, 70_000)]
    )
    def test_wavelet_matrix_queries_match_numpy(self, size, top):
        values = np.random.default_rng(size).zipf(1.3, size) % top
        matrix = WaveletMatrix.of(values)
        assert (matrix.values() == values).all()
        assert (matrix.access(np.arange(size)) == values).all()
        for value in (-1, 0, 1, 7, top - 1, 2 * top):
            expected = np.flatnonzero(values == value).tolist()
            assert list(chain(*matrix.occurrences(value))) == expected
            assert matrix.count(value) == len(expected)

    def test_query_offsets_and_checksums_match_reference(self, spark, odd_data):
        ids = [np.array([*encoded(text).ids, 2], "<u4") for text in TEXTS]
        starts = accumulate(map(len, ids), initial=0)
        expected = zip(range(len(ids)), starts, map(len, ids), map(zlib.crc32, ids))
        assert_same_rows(queries.stored_token_checksums(spark, odd_data), expected)

    def test_multi_shard_store_reads_as_contiguous_sequence(self, spark, tmp_path):
        rows = [(doc_id, prose(doc_id, 40)) for doc_id in (-3, 0, 0, 4, 5, 2**40)]
        rows += [(2**41, None), (None, "the end")]
        docs_df = with_extra_columns(
            make_docs_df(spark, reversed(rows)), "tie", "start"
        )
        tokenizer_path = get_vocabulary_path(queries.TOKENIZER_FILE)
        store = write_token_store(
            docs_df, str(tmp_path / "store"), tokenizer_path, 70_000, shard_tokens=120
        )
        assert store.manifest.count() > 2

        ids = [[*encoded(text).ids, 70_000] for _, text in rows]
        actual = (
            store.documents().orderBy("start").select("doc_id", "token_ids").collect()
        )
        assert actual == [(doc_id, tokens) for (doc_id, _), tokens in zip(rows, ids)]
        flat_ids = list(chain(*ids))
        assert_same_rows(
            store.tokens_between(100, 400), list(enumerate(flat_ids))[100:400]
        )
        query_ids = [13, 70_000, 5]
        assert_same_rows(
            store.count(query_ids),
            [(token, flat_ids.count(token)) for token in query_ids],
        )
        doc_offsets = [
            (row[0], i) for row, tokens in zip(rows, ids) for i in range(len(tokens))
        ]
        expected = [
            (pos, *doc_offsets[pos])
            for pos, token in enumerate(flat_ids)
            if token == 13
        ]
        assert_same_rows(store.occurrences(13), expected)

    def test_empty_input_writes_empty_store(self, spark, tmp_path):
        tokenizer_path = get_vocabulary_path(queries.TOKENIZER_FILE)
        store = write_token_store(
            documents(spark, []), str(tmp_path / "store"), tokenizer_path, 2
        )
        assert store.checksums().collect() == []

    def test_detects_corrupted_shard(self):
        values = np.random.default_rng(0).integers(0, 50_000, 5000)
        shard = Shard(pa.array([1]), np.array([5000]), WaveletMatrix.of(values))
        # Deliberately corrupt the serialized shard by flipping one bit.
        content = bytearray(shard.to_bytes())
        content[len(content) // 2] ^= 1
        with pytest.raises(zstandard.ZstdError):
            Shard.from_bytes(content)


class TestBytePairs:
    def test_query_matches_tiktoken(self, spark, odd_data, by_ranks):
        def build_expected_row(doc_id: int, text: str):
            ids = by_ranks.encode_ordinary(text)
            ids_csv = ",".join(map(str, ids))
            digests = (
                hashlib.sha256(value.encode()).hexdigest() for value in (ids_csv, text)
            )
            return doc_id, len(ids), *digests

        expected = [
            build_expected_row(doc_id, text or "") for doc_id, text in enumerate(TEXTS)
        ]
        assert_same_rows(queries.token_round_trip(spark, odd_data), expected)

    def test_encode_decode_round_trip(self, spark, codec):
        docs_df = make_docs_df(spark, [(None, text) for text in EDGE_CASE_TEXTS])
        docs_df = with_extra_columns(docs_df, "token_ids", "decoded")
        actual_df = bpe.decode(bpe.encode(docs_df, codec), codec).select(
            "text", "decoded"
        )
        assert_same_rows(
            actual_df, [(text, (text or "").encode()) for text in EDGE_CASE_TEXTS]
        )
        assert bpe.round_trip(documents(spark, []), codec).collect() == []

    def test_out_of_vocabulary_ids_decode_to_null(self, spark, codec):
        token_ids = [[64], None, [], [64, None], [-1], [64, 50_256]]
        df = frame(spark, "doc_id int, token_ids array<int>", enumerate(token_ids))
        decoded = [
            row["decoded"] for row in collect_sorted_by_id(bpe.decode(df, codec))
        ]
        assert decoded == [b"a", None, b"", None, None, None]

    def test_model_merges_by_rank_without_normalizing_input(self):
        ranks = {bytes([byte]): byte for byte in range(256)} | {
            b"bc": 300,
            b"ab": 301,
            b"xyz": 400,
        }
        processor = SentencePieceProcessor(
            model_proto=bpe.build_sentencepiece_model(ranks)
        )
        assert processor.encode("abcab²", out_type=str) == ["a", "bc", "ab", "²"]
        ids = bpe.BytePairCodec(ranks).encode(
            TextBatch.of(pa.array(["abc", "xyz", "xyzx"]))
        )
        assert ids.to_pylist() == [[97, 300], [400], list(b"xyzx")]
        with pytest.raises(ValueError, match="every byte"):
            bpe.BytePairCodec({b"a": 0})
