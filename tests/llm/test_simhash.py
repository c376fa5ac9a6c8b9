from __future__ import annotations

import random
from itertools import combinations
from math import comb

import pytest
from xxhash import xxh64_intdigest

from milepost.llm.components import connected_components
from milepost.llm.queries import near_duplicate_groups
from milepost.llm.simhash import (
    SimHash,
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from milepost.llm.workers import map_batches
from milepost.session import temporary_setting
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    spaced_words,
    with_extra_columns,
    make_docs_df,
)
from tests.support import assert_same_rows, frame


@pytest.fixture
def many_tasks(spark, as_if_large):
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def simhash(text: str | None) -> int:
    words = spaced_words(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bit_counts = (column.count("1") for column in zip(*hashes))
    return int(
        "0" + "".join(str(int(2 * ones > len(hashes))) for ones in bit_counts), 2
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    labels = {key: key for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        is_match = (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= max_distance
        if is_match and labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def test_query_matches_brute_force(spark, tmp_path):
    variants = [
        prose(seed, 400) + prose(i, i % 5) for seed in (1, 2, 3) for i in range(20)
    ]
    texts = [*EDGE_CASE_TEXTS, "two\twords", LONG_TEXT, *variants]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(simhash, texts)))
    labels = brute_force_components(fingerprints, 4)
    assert len(set(labels.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicate_groups(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("count, tile_rows", [(1000, 40), (10**8, 2048)])
def test_dense_clusters_stay_connected_with_linear_edge_count(
    spark, many_tasks, count, tile_rows
):
    rng, fingerprints = random.Random(0), set()
    for centre in (-(2**62) + 12345, 987654321987654321):
        for n_flips in [2] * 150 + [5] * 150:
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), n_flips))
            )
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    edges_df = find_near_duplicate_edges(
        fingerprints_df, count, SimHash(tile_rows=tile_rows)
    )
    assert edges_df.count() <= 3 * len(fingerprints)
    labels = brute_force_components({value: value for value in fingerprints}, 4)
    expected = [(node, parent) for node, parent in labels.items() if node != parent]
    assert_same_rows(connected_components(edges_df), expected)


def test_skewed_bucket_is_split_to_avoid_all_pairs_comparison(
    spark, many_tasks, monkeypatch
):
    rng, fingerprints = random.Random(0), set()
    for _ in range(750):
        value = rng.getrandbits(50) << 13
        variant = value ^ sum(
            1 << bit for bit in rng.sample(range(13, 63), rng.choice((4, 5)))
        )
        fingerprints |= {value - 2**63, variant - rng.choice((0, 2**63))}
    pair_counts = []

    def map_batches_spy(tiles_df, *args):
        pair_counts.append(
            sum(comb(n, 2) for _, n in tiles_df.groupBy("tile").count().collect())
        )
        return map_batches(tiles_df, *args)

    monkeypatch.setattr("milepost.llm.simhash.map_batches", map_batches_spy)
    fingerprints_df = frame(spark, "fingerprint bigint", zip(fingerprints))
    edges_df = find_near_duplicate_edges(
        fingerprints_df, len(fingerprints), SimHash(tile_rows=20)
    )
    assert pair_counts[0] < comb(len(fingerprints), 2) / 50
    labels = brute_force_components({value: value for value in fingerprints}, 4)
    expected = [(node, parent) for node, parent in labels.items() if node != parent]
    assert len(expected) > 100
    assert_same_rows(connected_components(edges_df), expected)


def test_connected_components_maps_long_chain_to_min_node(spark, many_tasks):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(
        frame(spark, "node bigint, parent bigint", edges)
    )
    assert_same_rows(components_df, [(node, min(nodes)) for node in sorted(nodes)[1:]])


@pytest.mark.parametrize(
    "count, n_masks", [(0, 5), (10**6, 5), (10**8, 15), (10**10, 35)]
)
def test_at_least_one_mask_excludes_any_four_flipped_bits(count, n_masks):
    masks = block_masks(count, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, as_if_large):
    a, b, c, d = (prose(seed, 50) for seed in range(4))
    rows = [(5, a), *[(2, a)] * 5, (None, a), (None, b), (None, b), (5, c)]
    rows += [(7, None), (8, ""), (9, d)]
    docs_df = with_extra_columns(
        make_docs_df(spark, rows), "row", "fingerprint", "first", "copies", "_salt"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(2, a), (None, b), (5, c), (7, None), (9, d)],
    )
    groups_df = (
        group_near_duplicates(docs_df).filter("doc_id IS NULL").select("component_id")
    )
    assert_same_rows(groups_df, [(2,), (None,), (None,)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
