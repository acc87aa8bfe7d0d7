"""Near-duplicate detection using SimHash fingerprints and a hierarchical Gray-code index.

Two fingerprints within Hamming distance d match exactly on some combination of all but d of their
bit blocks. Each combination defines a table, and the matching bits form the top level of its
hierarchy. Rows of a table that share those bits form a run. Spark sorts each table by run and Gray
rank, then splits it into pages that `gray_index` searches. When a run crosses page boundaries, its
parts are also compared pairwise. A run spanning many pages is first split into new tables over the
bits that vary within it, recursively for as long as that reduces comparisons. No links are missed,
and no task holds more than two pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bit_get,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    min_by,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from lakewarden.llm.batches import with_small_arrow_batches
from lakewarden.llm.gray_index import (
    build_tree_levels,
    gray_encode,
    find_connected_components,
)
from lakewarden.operators.components import connected_components
from lakewarden.operators.joins import lookup_join, union_all
from lakewarden.sources.scratch import materialize

WORDS_PER_SHINGLE = 4
MAX_HAMMING_DISTANCE = 4
PAGE_SIZE = 8_192

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536

# Target mean run length. More blocks give more tables with shorter runs.
_RUN_LENGTH = 128
_MAX_TABLES = 128

# Split runs longer than this many pages, if at most this fraction of candidate pairs remains.
_LONG_RUN_PAGES = 8
_MAX_REMAINING_PAIR_RATIO = 0.75
_RUN_KEYS = ["table", "run"]

# Schema for the part of a run at a page boundary, identified by its first rank.
_BOUNDARY_RUN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("table", "run", "part", "mask", "pattern")]
    + [("ranks", pa.list_(pa.int64()))]
)


def fingerprint(text: bytes, shingle_words: int = WORDS_PER_SHINGLE) -> int:
    """Compute the SimHash of a text: the bitwise majority of its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are weighted by
    frequency, and ties give a 0 bit. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def compute_fingerprint(
    text_col: str, shingle_words: int = WORDS_PER_SHINGLE
) -> Column:
    """Return the 64-bit `fingerprint` of a text column as a long, treating null text as empty."""

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64, len(texts)).view(np.int64))

    return fingerprint_udf(col(text_col).cast("string").cast("binary"))


def find_near_duplicate_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return links (`left`, `right`) between near-duplicate values of `fingerprint`.

    The links form the same connected components as the full set of pairs within `max_distance`.
    Fingerprints are deduplicated before indexing. `page_size` only affects performance.
    """
    count = fingerprints.count()
    long_run_threshold = _LONG_RUN_PAGES * page_size
    masks = _build_table_masks(count, max_distance)
    ranked = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rank", col("fingerprint"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    entries = ranked.withColumn(
        "table", explode(array(*map(_signed_long_literal, masks)))
    ).selectExpr("table", "fingerprint & table AS run", "rank")

    def search_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), page_size):
                yield _search_page(batch.slice(start, page_size), max_distance)

    def search_across_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ranks in batch["ranks"]:
                codes = gray_encode(ranks.values.to_numpy())
                yield _build_link_batch(
                    codes, np.zeros(len(codes), np.int64), max_distance
                )

    link_schema = "left long, right long"
    page_schema = f"links array<struct<{link_schema}>>, edges array<{from_arrow_type(_BOUNDARY_RUN_TYPE).simpleString()}>"
    links = []
    while entries is not None:
        sorted_entries = entries.repartitionByRange(
            *_RUN_KEYS, "rank"
        ).sortWithinPartitions(*_RUN_KEYS, "rank")
        pages = materialize(sorted_entries.mapInArrow(search_pages, page_schema))
        parts = pages.select(inline("edges"))
        entries = None
        if count > long_run_threshold:
            parts, entries = _split_long_runs(parts, long_run_threshold, max_distance)
        cross_page_links = _facing_parts(parts, max_distance).mapInArrow(
            search_across_pages, link_schema
        )
        links += [pages.select(inline("links")), cross_page_links]
    return union_all(links)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest id).

    Documents are linked if their fingerprints differ in at most `max_distance` bits. Null and
    empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated.
    Duplicate rows are preserved, null ids are skipped when choosing the smallest id, and other
    columns are ignored. Empty input returns an empty result.
    """
    fingerprint_expr = compute_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        with_small_arrow_batches(docs).select("doc_id", fingerprint_expr)
    )
    components = connected_components(
        find_near_duplicate_links(fingerprints, max_distance, page_size)
    )
    clustered = lookup_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    ).withColumn("component", coalesce("component", "fingerprint"))
    min_ids = clustered.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(clustered, min_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = WORDS_PER_SHINGLE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Rows that share an id are treated as one document, and the row with the smallest text is kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    id_stats = clusters.groupBy("doc_id").agg(
        expr("max(doc_id <=> component_id) AS kept"), F.count("*").alias("copies")
    )
    ids_to_deduplicate = materialize(id_stats.where("NOT kept OR copies > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)

    unique_docs = filter_by_ids(ids_to_deduplicate, "left_anti")
    repeated_ids = ids_to_deduplicate.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), struct("text")).alias("row")
    return unique_docs.union(
        filter_by_ids(repeated_ids, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - 2**64 if bits >= 2**63 else bits).cast("long")


def _build_table_masks(count: int, max_distance: int) -> list[int]:
    """Return the bitmask of each table, using the fewest blocks that keep runs short."""
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must lie between 0 and 63")
    num_blocks = max_distance + 1
    while (
        count > _RUN_LENGTH * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _build_link_batch(
    codes: np.ndarray, groups: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    roots = find_connected_components(codes, groups, max_distance)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    signed_codes = codes.view(np.int64)
    return pa.record_batch(
        {"left": signed_codes[non_roots], "right": signed_codes[roots[non_roots]]}
    )


def _search_page(page: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return one row with the page's links and its first and last runs, which may span pages."""
    table, run, ranks = (column.to_numpy() for column in page.columns)
    groups = np.r_[0, np.cumsum((table[1:] != table[:-1]) | (run[1:] != run[:-1]))]
    codes = gray_encode(ranks)
    boundary_runs = []
    for group in {0, groups[-1]}:
        members = np.flatnonzero(groups == group)
        root = build_tree_levels(codes[members], groups[members])[-1]
        boundary_runs.append(
            {
                "table": table[members[0]],
                "run": run[members[0]],
                "part": ranks[members[0]],
                "mask": root.mask.view(np.int64)[0],
                "pattern": root.pattern.view(np.int64)[0],
                "ranks": ranks[members],
            }
        )
    links = _build_link_batch(codes, groups, max_distance).to_struct_array()
    return pa.record_batch(
        {
            "links": pa.ListArray.from_arrays([0, len(links)], links),
            "edges": pa.array([boundary_runs], pa.list_(_BOUNDARY_RUN_TYPE)),
        }
    )


def _split_long_runs(
    parts: DataFrame, long_run_threshold: int, max_distance: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the parts of unsplit runs and the new table entries for split runs, if any."""
    run_sizes = parts.groupBy(*_RUN_KEYS).agg(F.sum(size("ranks")).alias("size"))
    long_runs = run_sizes.where(col("size") > long_run_threshold)
    if long_runs.isEmpty():
        return parts, None

    @arrow_udf("array<long>")
    def block_masks_udf(bit_frequencies: pa.Array) -> pa.Array:
        masks = [
            _build_balanced_masks(row.values.to_numpy(), max_distance + 1)
            for row in bit_frequencies
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    def explode_runs(runs: DataFrame) -> DataFrame:
        # Rebalance to avoid skew: the join would otherwise send all pages of a run to one task.
        pages = lookup_join(parts.select(*_RUN_KEYS, "ranks"), runs, _RUN_KEYS).hint(
            "rebalance"
        )
        ranks = pages.withColumn("rank", explode("ranks")).drop("ranks")
        return ranks.withColumn("code", expr("rank ^ shiftrightunsigned(rank, 1)"))

    bit_frequencies = array(*(avg(bit_get("code", lit(bit))) for bit in range(64)))
    run_stats = (
        explode_runs(long_runs).groupBy(*_RUN_KEYS).agg(bit_frequencies.alias("shares"))
    )
    run_masks = materialize(
        run_stats.select(*_RUN_KEYS, block_masks_udf("shares").alias("blocks"))
    )
    splittable_runs = run_masks.where(size("blocks") > 0)
    if splittable_runs.isEmpty():
        return parts, None
    entries = (
        explode_runs(splittable_runs)
        .withColumn("block", explode("blocks"))
        .selectExpr(
            "xxhash64(table, run, block) AS table", "code & block AS run", "rank"
        )
    )
    return parts.join(splittable_runs, _RUN_KEYS, "left_anti"), entries


def _build_balanced_masks(bit_frequencies: np.ndarray, count: int) -> np.ndarray:
    """Return disjoint masks of similar selectivity, or none if they would prune too few pairs.

    `bit_frequencies` holds the fraction of a run's codes with each bit set. Codes that differ in
    fewer than `count` bits match on at least one mask.
    """
    match_probability = bit_frequencies**2 + (1 - bit_frequencies) ** 2
    masks = np.zeros(count, np.uint64)
    remaining_pair_ratios = np.ones(count)
    for bit in np.argsort(match_probability, kind="stable"):
        least_selective = remaining_pair_ratios.argmax()
        masks[least_selective] |= np.uint64(1) << np.uint64(bit)
        remaining_pair_ratios[least_selective] *= match_probability[bit]
    return masks.view(np.int64)[
        : count if remaining_pair_ratios.sum() <= _MAX_REMAINING_PAIR_RATIO else 0
    ]


def _facing_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return the combined `ranks` of each pair of parts in a run whose patterns allow a link."""
    left, right = (
        parts.select("table", "run", struct("part", "mask", "pattern").alias(name))
        for name in ("one", "other")
    )
    min_distance = "bit_count((one.pattern ^ other.pattern) & one.mask & other.mask)"
    pairs = (
        left.join(right, ["table", "run"])
        .where(f"one.part < other.part AND {min_distance} <= {max_distance}")
        .selectExpr("table", "one.part AS one", "other.part AS other")
    )
    for side in ("one", "other"):
        ranks = parts.selectExpr("table", f"part AS {side}", f"ranks AS {side}_ranks")
        pairs = pairs.join(ranks, ["table", side])
    return pairs.select(concat("one_ranks", "other_ranks").alias("ranks")).hint(
        "rebalance"
    )
