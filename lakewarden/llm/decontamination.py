"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1s of a fixed mask and ignores those at its 0s, so it
tolerates a substitution that would break a plain n-gram (Ma, Tromp and Li, "PatternHunter", 2002).
Documents and benchmark items are joined on their seeds, and each hit is then verified by comparing
the surrounding words one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewarden.llm.expressions import text_or_empty
from lakewarden.operators.joins import lookup_join
from lakewarden.sources.scratch import materialize

# Maximum number of distinct benchmark seeds (about 200 MB as a hash table) to broadcast for
# filtering document seeds. Above this, both sides' seeds are shuffled, without their context words.
MAX_BROADCAST_SEEDS = 4_000_000

_WORD = r"[\p{L}\p{N}\p{M}]+"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedConfig:
    """Spaced-seed settings. An overlap is `window` aligned words with at most `substitutions` mismatches.

    The masks are validated to be lossless: for every placement of the substitutions, some mask
    fits in the window while avoiding all of them. Seeding therefore misses no overlap.

    Items with fewer than `min_item_words` words are skipped. Raise it for a benchmark whose short
    items, such as "yes", are too common to indicate contamination.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if (
            not all(mask[:1] == mask[-1:] == "1" for mask in self.masks)
            or self.window > 31
        ):
            raise ValueError(
                "masks must start and end with 1, and the window be 31 words at most"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask avoids substitutions at {mismatches}")

    @property
    def shortest(self) -> int:
        """The length of the shortest mask, in words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest


DEFAULT_SEED_CONFIG = SeedConfig()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: SeedConfig = DEFAULT_SEED_CONFIG,
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Find overlaps between documents (`doc_id`, `text`) and benchmark items (`item_id`, `text`).

    Returns one row per document, item and alignment. The overlap spans the zero-based word range
    [`start`, `end`) of the document and begins at word `item_start` of the item. Words are
    lowercased runs of letters and digits, so case, whitespace and punctuation are ignored.

    An item shorter than the window needs as many matching words as a full window does, capped at
    its own length: by default a 12-word item allows one mismatch and shorter items must match
    exactly. Texts are never truncated, and null or empty texts never match. Duplicate rows and
    extra columns are ignored, and the result is empty if either input is empty.
    `max_broadcast_seeds` affects performance only.
    """
    alignments = _find_alignments(docs, benchmark, config, max_broadcast_seeds)
    return lookup_join(alignments, _item_fingerprints(benchmark), ["wording"]).select(
        "doc_id", "item_id", "start", "end", expr("start - shift AS item_start")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (overlapping items) and `overlap_words` (length
    of the longest overlap) for each row of `docs`. Both counts are 0 for a clean document.

    Items with identical words are deduplicated for the search and counted afterwards, rather than
    joined to documents individually. An `item_id` with several distinct word sequences counts once
    for each, and a null ID is treated like any other.
    """
    overlap_lengths = (
        _find_alignments(docs, benchmark, config, MAX_BROADCAST_SEEDS)
        .groupBy("doc_id", "wording")
        .agg(F.max(col("end") - col("start")).cast("long").alias("words"))
    )
    doc_stats = (
        lookup_join(
            overlap_lengths,
            _item_fingerprints(benchmark).groupBy("wording").count(),
            ["wording"],
        )
        .groupBy("doc_id")
        .agg(F.sum("count").alias("n_items"), F.max("words").alias("overlap_words"))
    )
    return lookup_join(docs.select("doc_id"), doc_stats, ["doc_id"], "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(coalesce(name, lit(0)).alias(name) for name in ("n_items", "overlap_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig = DEFAULT_SEED_CONFIG
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` has no benchmark overlap, keeping all columns.

    One overlap is enough to drop a document, so the first pass verifies each hit against a single
    item. Only the remaining documents are checked against the other items. This avoids a join
    fan-out for documents that quote a passage shared by thousands of items.
    """
    benchmark_seeds = _build_benchmark_seeds(benchmark, config)
    contexts = benchmark_seeds.select("seed", "item_context", "needed")
    first_contexts = contexts.groupBy("seed").agg(
        F.min(struct("needed", "item_context")).alias("first")
    )
    hits = materialize(
        _find_seed_hits(docs, benchmark_seeds, config, MAX_BROADCAST_SEEDS)
    )

    def find_contaminated_ids(candidates: DataFrame) -> DataFrame:
        doc_matches = (
            _compared(candidates, config)
            .groupBy("doc_id")
            .agg(F.max("bits").alias("bits"))
        )
        return materialize(doc_matches.filter("bits > 0").select("doc_id"))

    first_pass_ids = find_contaminated_ids(
        lookup_join(hits, first_contexts.select("seed", "first.*"), ["seed"])
    )
    remaining_hits = lookup_join(hits, first_pass_ids, ["doc_id"], "left_anti")
    contaminated_ids = first_pass_ids.union(
        find_contaminated_ids(
            lookup_join(remaining_hits, contexts.distinct(), ["seed"])
        )
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty("text")), lit(_WORD), 0)


def _text_fingerprint() -> Column:
    """Hash the tokenized text, so that texts with the same word sequence share a fingerprint."""
    return xxhash64(_tokenize()).alias("wording")


def _item_fingerprints(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(_text_fingerprint(), "item_id").distinct()


def _build_benchmark_seeds(benchmark: DataFrame, config: SeedConfig) -> DataFrame:
    """Build the seeds of each distinct item text, with their context and required match count."""
    unique_texts = benchmark.groupBy(_text_fingerprint()).agg(
        F.min("text").alias("text")
    )
    min_matches = least(col("n_words"), lit(config.window - config.substitutions))
    return materialize(
        _generate_seeds(
            _hash_and_pad_words(unique_texts, ["wording"], config, 1),
            config,
            range(1, config.shortest),
        )
        .filter(col("fits") & (col("n_words") >= config.min_item_words))
        .select(
            "seed",
            "wording",
            col("place").alias("item_place"),
            _seed_context(config).alias("item_context"),
            min_matches.alias("needed"),
            "n_words",
        )
    )


def _find_seed_hits(
    docs: DataFrame, benchmark_seeds: DataFrame, config: SeedConfig, max_broadcast: int
) -> DataFrame:
    """Return the document seeds that also occur in the benchmark, with their context words."""
    short_length = when(col("n_words") < config.shortest, col("n_words"))
    num_seeds, short_lengths = benchmark_seeds.agg(
        count_distinct("seed"), collect_set(short_length)
    ).first()
    distinct_seeds = benchmark_seeds.select("seed").distinct()
    if num_seeds <= max_broadcast:
        doc_seeds = _generate_seeds(
            _hash_and_pad_words(docs, ["doc_id"], config, 0), config, short_lengths
        )
        hits = doc_seeds.join(broadcast(distinct_seeds), "seed", "left_semi")
    else:
        join_keys = ["doc_id", "text_hash"]
        padded_docs = _hash_and_pad_words(
            docs.withColumn("text_hash", xxhash64("text")), join_keys, config, 0
        )
        seed_positions = _generate_seeds(padded_docs, config, short_lengths).select(
            *join_keys, "place", "seed"
        )
        hits_by_doc = (
            lookup_join(seed_positions, distinct_seeds, ["seed"], "left_semi")
            .groupBy(*join_keys)
            .agg(collect_set(struct("place", "seed")).alias("hits"))
        )
        hits = lookup_join(padded_docs, hits_by_doc, join_keys).select(
            "doc_id", "words", inline("hits")
        )
    return hits.select(
        "seed", "doc_id", "place", _seed_context(config).alias("context")
    )


def _compared(hits: DataFrame, config: SeedConfig) -> DataFrame:
    """Add `bits` to each hit, a bitmask of the context words that match within a verified overlap."""
    match_bits = sum(
        when(col("context")[i] == col("item_context")[i], lit(1 << i)).otherwise(0)
        for i in range(config.lead + config.window)
    )
    return hits.withColumn("agreed", match_bits.cast("long")).withColumn(
        "bits", _verify_match_bits(config)
    )


def _find_alignments(
    docs: DataFrame, benchmark: DataFrame, config: SeedConfig, max_broadcast: int
) -> DataFrame:
    """Return the overlap's `start` and `end` per document, item fingerprint and offset (`shift`)."""
    benchmark_seeds = _build_benchmark_seeds(benchmark, config)
    hits = _compared(
        _find_seed_hits(docs, benchmark_seeds, config, max_broadcast).join(
            benchmark_seeds, "seed"
        ),
        config,
    )
    bits = col("bits")
    context_start = when(col("bits") > 0, col("place") - config.lead)
    return (
        hits.groupBy(
            "doc_id", "wording", (col("place") - col("item_place")).alias("shift")
        )
        .agg(
            F.min(context_start + bit_count(bits.bitwiseAND(-bits) - 1)).alias("start"),
            F.max(context_start + F.length(F.bin(bits))).alias("end"),
        )
        .filter(col("start").isNotNull())
    )


def _hash_and_pad_words(
    df: DataFrame, key_cols: Sequence[str], config: SeedConfig, pad_value: int
) -> DataFrame:
    """Convert each text to a padded array of word hashes (`words`) and a word count (`n_words`).

    Documents and benchmark items use different pad values, so that padding never matches.
    """
    hashes = transform(_tokenize(), lambda word: xxhash64(word))
    left_pad, right_pad = (
        array_repeat(lit(pad_value).cast("long"), count)
        for count in (config.lead, config.window)
    )
    # The explode stops Spark from inlining and repeating the tokenization at every use of `words`.
    padded_df = df.select(
        *key_cols, explode(array(concat(left_pad, hashes, right_pad))).alias("words")
    )
    return padded_df.withColumn(
        "n_words", size("words") - (config.lead + config.window)
    )


def _generate_seeds(
    padded_df: DataFrame, config: SeedConfig, short_lengths: Sequence[int]
) -> DataFrame:
    """Generate a `seed` per word position and mask. `fits` flags the seeds that are valid for items.

    Items with a length in `short_lengths` are shorter than every mask, so they get an all-ones mask
    that covers the whole item.
    """
    masks = [*config.masks, *("1" * length for length in short_lengths)]
    n_words = col("n_words")
    position = col("place")
    min_span = min(map(len, masks))
    span = lit([len(mask) for mask in masks])[col("mask")]

    def hash_seed(mask: str) -> Column:
        return xxhash64(
            *(
                col("words")[position + (config.lead + offset)]
                for offset in _mask_offsets(mask)
            )
        )

    fits = when(span < config.shortest, span == n_words).otherwise(
        position + span <= n_words
    )
    return (
        padded_df.filter(n_words >= min_span)
        .withColumn("place", explode(sequence(lit(0), n_words - min_span)))
        .select("*", posexplode(array(*map(hash_seed, masks))).alias("mask", "seed"))
        .withColumn("fits", fits)
    )


def _seed_context(config: SeedConfig) -> Column:
    """Return the slice of `words` that covers every window that can contain the seed."""
    return F.slice("words", col("place") + 1, config.lead + config.window)


def _verify_match_bits(config: SeedConfig) -> Column:
    """Keep the per-word match bits in `agreed` that lie in a window with at least `needed` matches."""
    window_mask = 2**config.window - 1
    windows = (
        col("agreed").bitwiseAND(window_mask << start)
        for start in range(config.lead + 1)
    )
    verified_bits = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    return reduce(lambda acc, bits: acc.bitwiseOR(bits), verified_bits)
