"""Near-duplicate document detection using SimHash and pigeonhole blocking.

When split into blocks, fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks
(Manku, Jain and Das Sarma, WWW 2007). Fingerprints are therefore bucketed by block values and
compared only within a bucket. This misses no matches and never materializes all pairs: identical
fingerprints are aggregated before the shuffle, oversized buckets are split again on the bits that
vary within them, and tasks emit one spanning star graph per component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from milepost.frames import union_by_name
from milepost.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from milepost.llm.columns import temp_column_name, quoted_columns
from milepost.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    iter_group_aligned_chunks,
)
from milepost.llm.texts import NON_WHITESPACE, TextBatch, map_texts
from milepost.llm.workers import map_batches
from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
# Shuffling and sorting a row takes about as long as this many comparisons.
_COMPARISONS_PER_ROW = 200
# Above this many parts, splitting a bucket on new blocks replicates fewer rows than tiling it.
_MAX_PARTS = 8


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Texts match if their fingerprints differ in at most ``max_distance`` bits.

    Buckets with more than ``tile_rows`` fingerprints are split, which does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    tile_rows: int = 2048

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_rows < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ValueError(f"out of range: {self}")


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of ``text`` as a long: the bits set in over half its shingle hashes.

    Shingles are hashed with XXH64. Words are split on ASCII whitespace, with A-Z lowercased. Text
    with fewer than ``shingle_words`` words is one shingle. Null text or text with no words has
    fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint")


def group_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the minimum id in the row's connected component. Null ids sort last, so it
    is null only if every id in the group is. Texts with no words are matched like any others.
    """
    groups = _assign_groups(docs, method)
    return groups.select(
        "row.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each ``group_near_duplicates`` group.

    A hash of the text breaks ties between equal or null ids. Exact duplicates are also removed.
    """
    key_col = temp_column_name("row")
    keep_col = temp_column_name("stays")
    grouped = (
        _assign_groups(docs, method)
        .filter("group_rows > 1")
        .groupBy(col("row").alias(key_col))
    )
    is_first = bool_or(col("row") == col("first"))
    decisions = grouped.agg(is_first.alias(keep_col), F.count("*").alias("copies"))
    decisions, metrics = materialize_with_metrics(
        decisions.filter(~col(keep_col) | (col("copies") > 1)),
        "verdicts",
        repeated=count_if(keep_col),
        most_copies=coalesce(F.max("copies"), lit(0)),
    )

    keyed = docs.withColumn(key_col, _row_key())
    hot_keys = find_hot_keys(keyed, [key_col], metrics["most_copies"])
    join = partial(
        salted_join, keyed, keys=[key_col], hot_keys=hot_keys, has_copies=True
    )
    deduplicated = join(decisions.select(key_col), how="left_anti")
    if metrics["repeated"]:
        exact_duplicates = join(
            decisions.filter(keep_col).select(key_col), how="left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates([key_col]))
    return deduplicated.select(*quoted_columns(docs.columns))


def find_near_duplicate_edges(
    fingerprints: DataFrame, count: int, method: SimHash
) -> DataFrame:
    """Return edges that connect all near-duplicate ``fingerprint`` values.

    ``count`` is the approximate number of distinct fingerprints.
    """
    masks = (
        np.array(block_masks(count, method.max_distance), np.uint64)
        .view(np.int64)
        .tolist()
    )
    initial_bucket = {"bucket": lit(0), "masks": lit(masks).cast("array<bigint>")}
    members = union_by_name(
        _split_oversized_buckets(
            _split_buckets_by_masks(fingerprints.withColumns(initial_bucket)), method
        )
    )

    # Assign one tile to each pair of parts in a bucket. Buckets have few parts at this point.
    n_parts = coalesce("parts", lit(1))
    part = pmod(xxhash64("fingerprint"), n_parts)
    steps = sequence(lit(1), greatest(n_parts - 1, lit(1)))
    other_part = pmod(part + col("step"), n_parts)
    tile = xxhash64(
        "bucket", least(part, other_part), greatest(part, other_part)
    ).alias("tile")
    tiles = members.withColumn("step", explode(steps)).select(tile, "fingerprint")
    tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(tiles, partial(_verify_tiles, method.max_distance), EDGE_SCHEMA)


def block_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks mean more masks and more rows, but each mask covers more bits and yields smaller
    buckets. The block count with the lowest estimated cost is used. For a distance of 4, that gives
    5 masks of about 13 bits for up to five million fingerprints, 15 masks of 21 bits for up to a
    billion, and 35 masks of 27 bits beyond that.
    """

    def estimate_cost(block_count: int) -> float:
        bucket_rows = count / 2 ** (64 * (block_count - max_distance) / block_count)
        return math.comb(block_count, max_distance) * (
            _COMPARISONS_PER_ROW + bucket_rows / 2
        )

    n_blocks = min(range(max_distance + 1, 65), key=estimate_cost)
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]


def _split_buckets_by_masks(members: DataFrame) -> DataFrame:
    """Split each ``bucket``, assigning every ``fingerprint`` to one sub-bucket per mask."""
    masked = members.withColumn("mask", explode("masks"))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return masked.select(bucket.alias("bucket"), "fingerprint")


def _split_oversized_buckets(
    members: DataFrame, method: SimHash
) -> Iterator[DataFrame]:
    """Split buckets until each has few ``parts``. ``parts`` is null if a bucket fits in one tile.

    Near-duplicates in a bucket match on at least one of ``max_distance + 1`` blocks of its varying
    bits. Each sub-bucket has fewer varying bits, which guarantees termination.
    """
    n_parts = ceil(F.count("*") / method.tile_rows)
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    is_too_large = (col("parts") > _MAX_PARTS) & (
        bit_count("varying") > method.max_distance
    )
    masks = when(
        is_too_large, _split_bits_round_robin(col("varying"), method.max_distance + 1)
    ).alias("masks")
    while True:
        bucket_stats = members.groupBy("bucket").agg(
            n_parts.alias("parts"), varying_bits.alias("varying")
        )
        large_buckets, metrics = materialize_with_metrics(
            bucket_stats.filter("parts > 1").select("bucket", "parts", masks),
            "crowds",
            too_large=F.count("masks"),
            most_rows=zeroifnull(F.max("parts")) * method.tile_rows,
        )
        hot_keys = find_hot_keys(members, ["bucket"], metrics["most_rows"])
        members = salted_join(members, large_buckets, ["bucket"], "left", hot_keys)
        yield members.filter("masks IS NULL").drop("masks")
        if not metrics["too_large"]:
            return
        members = materialize(_split_buckets_by_masks(members), "buckets")


def _split_bits_round_robin(bits: Column, n_blocks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``n_blocks`` masks."""
    bit_masks = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    bit_masks = F.filter(bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bit_masks, lambda _, index: index % n_blocks == block)
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_blocks - 1)), build_mask)


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts null ids last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("hash")
    )


def _assign_groups(docs: DataFrame, method: SimHash) -> DataFrame:
    """Return each ``row`` key and ``fingerprint`` with its group's ``first`` and ``group_rows``."""
    rows = docs.select(_row_key(), fingerprint(method.shingle_words)).toDF(
        "row", "fingerprint"
    )
    rows, row_metrics = materialize_with_metrics(rows, "fingerprints")
    vertices = rows.groupBy("fingerprint")
    vertices = vertices.agg(
        F.min("row").alias("first"), F.count("*").alias("group_rows")
    )
    vertices, vertex_metrics = materialize_with_metrics(vertices, "classes")

    edges = find_near_duplicate_edges(
        vertices.select("fingerprint"), vertex_metrics["rows"], method
    )
    components = connected_components(edges).toDF("fingerprint", "root")
    vertices = vertices.join(components, "fingerprint", "left")
    vertices = materialize(
        vertices.withColumn("root", coalesce("root", "fingerprint")), "classes"
    )
    groups = vertices.groupBy("root")
    groups = groups.agg(
        F.min("first").alias("first"), F.sum("group_rows").alias("group_rows")
    )

    # Most documents are in singleton groups, which can be left out of the lookups below.
    hot_roots = find_hot_keys(vertices, ["root"], vertex_metrics["rows"])
    roots = vertices.select("fingerprint", "root")
    duplicate_groups = salted_join(
        roots, groups.filter("group_rows > 1"), ["root"], "inner", hot_roots
    )
    duplicate_groups = materialize(duplicate_groups.drop("root"), "groups")
    hot_fingerprints = find_hot_keys(rows, ["fingerprint"], row_metrics["rows"])
    joined = salted_join(
        rows,
        duplicate_groups,
        ["fingerprint"],
        "left",
        hot_fingerprints,
        has_copies=True,
    )
    return joined.withColumn("first", coalesce("first", "row")).fillna(
        {"group_rows": 1}
    )


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> pa.Array:
    words = texts.lower().words(NON_WHITESPACE)
    all_words = pa.LargeListArray.from_arrays(
        [0, len(words.starts)], words.spellings.to_arrow()
    )
    normalized = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    word_starts = words.spellings.offsets + np.arange(len(words.starts) + 1)

    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(shingle_counts))
    bounds = zip(
        word_starts[first_words].tolist(),
        (word_starts[first_words + widths[doc_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(normalized[start:end], _SEED) for start, end in bounds], "<u8"
    )

    # Deriving bit counts from per-byte histograms is faster than counting all 64 bits separately.
    result = np.empty((len(texts), 8), np.uint8)
    for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            doc_indices * 256 + values, minlength=len(texts) * 256
        ).reshape(-1, 256)
        result[:, byte_index] = np.packbits(
            2 * (histogram @ _BYTE_TO_BITS) > shingle_counts[:, None]
        )
    return pa.array(result.view("<i8").reshape(-1))


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs in each tile and yield edges that connect the matches."""
    for tiles, fingerprints in iter_group_aligned_chunks(batches):
        union_find = UnionFind(fingerprints)
        bits = fingerprints.view(np.uint64)
        tile_ends = np.searchsorted(tiles, tiles, "right")
        left, step = np.arange(len(tiles)), 1
        while len(left := left[left + step < tile_ends[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + step]) <= max_distance
            ]
            union_find.unite(matches, matches + step)
            step += 1
        yield union_find.stars()
