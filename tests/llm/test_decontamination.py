"""Tests that seed-based overlap detection matches a brute-force sliding-window search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from lakewarden.llm import decontamination
from lakewarden.llm.decontamination import SeedConfig
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    measure_shuffle_bytes,
)

ITEMS_SCHEMA = "item_id long, text string"


def sliding_window_reference(docs, items):
    for doc_id, text in docs:
        doc_words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, passage in items:
            item_words = re.findall(r"[^\W_]+", (passage or "").lower())
            for shift in range(-len(item_words), len(doc_words)):
                positions = range(
                    max(shift, 0), min(shift + len(item_words), len(doc_words))
                )
                matches = [
                    pos
                    for pos in positions
                    if doc_words[pos] == item_words[pos - shift]
                ]
                windows = (
                    [pos for pos in matches if start <= pos < start + 13]
                    for start in matches
                )
                overlap = [
                    pos
                    for window in windows
                    if len(window) >= min(11, len(item_words))
                    for pos in window
                ]
                if overlap:
                    yield doc_id, item_id, min(overlap), max(overlap) + 1, min(
                        overlap
                    ) - shift


@pytest.mark.parametrize("broadcast", [decontamination.MAX_BROADCAST_SEEDS, 0])
def test_overlaps_match_sliding_window_reference(spark, broadcast):
    rng = random.Random(1)
    passages = [generate_text(rng, n_words) for n_words in (3, 5, 6, 7, 10, 12, 13, 40)]
    items = list(enumerate([None, "", "ka " * 20, *passages]))
    texts = [*EDGE_CASE_TEXTS[:-1], "ka " * 30]
    for _ in range(200):
        words = rng.choice(items[3:])[1].split()[rng.choice([0, 0, 1, 5]) :]
        for pos in rng.sample(
            range(len(words)), min(len(words), rng.choice([0, 1, 2, 3, 8]))
        ):
            words[pos] = "other"
        variant = rng.choice([" ", ", ", "\n"]).join(words).upper()
        texts.append(
            f"{generate_text(rng, rng.choice([0, 9]))} {variant} {generate_text(rng, rng.choice([0, 9]))}"
        )
    docs = list(enumerate(texts))
    overlaps_df = decontamination.find_overlaps(
        documents(spark, docs + docs[-3:], ["words", "seed", "place", "item_id"]),
        make_df(spark, ITEMS_SCHEMA, items * 2),
        max_broadcast_seeds=broadcast,
    )
    expected = list(sliding_window_reference(docs, items))
    assert 50 < len(expected) < 200
    assert_rows_equal(overlaps_df, expected)
    assert "Python" not in get_executed_plan(overlaps_df)


def test_flags_and_drops_long_document_with_trailing_overlap(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30, "cc")
    clean_text = generate_text(rng, 50, "cc")
    rows = [
        (1, f"{generate_text(rng, 100_000)} {item}"),
        (2, clean_text),
        (2, clean_text),
        (3, None),
        (None, item),
    ]
    docs_df = documents(spark, rows, ["n_items"])
    benchmark_df = make_df(spark, ITEMS_SCHEMA, [(7, item)])
    assert_rows_equal(
        decontamination.flag_contaminated(docs_df, benchmark_df),
        [
            (1, True, 1, 30),
            (None, True, 1, 30),
            *((doc_id, False, 0, 0) for doc_id in (2, 2, 3)),
        ],
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(clean_df, [(*row, "n_items") for row in rows[1:4]])
    assert decontamination.drop_contaminated(
        docs_df, benchmark_df.limit(0)
    ).count() == len(rows)
    assert decontamination.flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_finds_all_items_with_shared_prefix(spark):
    rng = random.Random(3)
    prefix = generate_text(rng, 9, "cc")
    items = [
        (item_id, f"{prefix} {generate_text(rng, 5, 'cc')}") for item_id in range(30)
    ]
    items += [(30, items[0][1].upper()), (None, items[0][1])]
    texts = [text for _, text in items[:30]] + [
        f"{prefix} {generate_text(rng, 9)}" for _ in range(10)
    ]
    docs = list(enumerate(texts))
    docs_df = documents(spark, docs)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    expected = list(sliding_window_reference(docs, items))
    assert_rows_equal(decontamination.find_overlaps(docs_df, benchmark_df), expected)

    items_by_doc = {
        doc_id: {item for doc, item, *_ in expected if doc == doc_id}
        for doc_id, _ in docs
    }
    flags_df = decontamination.flag_contaminated(docs_df, benchmark_df).select(
        "doc_id", "n_items"
    )
    assert_rows_equal(
        flags_df, [(doc_id, len(item_ids)) for doc_id, item_ids in items_by_doc.items()]
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df).select("doc_id")
    assert_rows_equal(clean_df, [(doc_id,) for doc_id in range(30, 40)])


def test_counts_duplicates_on_both_sides_without_join_explosion(spark):
    passage = lit(generate_text(random.Random(4), 60, "cc"))
    docs_df = spark.range(5_000).select(
        col("id").alias("doc_id"), passage.alias("text")
    )
    benchmark_df = docs_df.withColumnRenamed("doc_id", "item_id")
    flags_df = decontamination.flag_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        flags_df.groupBy("n_items", "overlap_words").count(), [(5_000, 60, 5_000)]
    )
    variants_df = benchmark_df.withColumn(
        "text", concat_ws(" ", "item_id", "text", "item_id")
    )
    assert decontamination.drop_contaminated(docs_df, variants_df).isEmpty()


def test_short_items_require_full_match_and_respect_min_item_words(spark):
    docs_df = documents(
        spark, enumerate(["Yes!", "a one two three four five", "one two 3 four five"])
    )
    benchmark_df = make_df(
        spark, ITEMS_SCHEMA, [(1, "yes"), (5, "One, two, three, four, five.")]
    )
    assert_rows_equal(
        decontamination.find_overlaps(docs_df, benchmark_df),
        [(0, 1, 0, 1, 0), (1, 5, 1, 6, 0)],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, SeedConfig(min_item_words=2)
    )
    assert_rows_equal(clean_df.select("doc_id"), [(0,), (2,)])


def test_shuffle_bytes_per_word_are_bounded_without_broadcast(spark):
    rng = random.Random(5)
    item = generate_text(rng, 30, "cc")
    docs_df = documents(spark, [(1, f"{generate_text(rng, 100_000)} {item}")])

    def run_search():
        overlaps_df = decontamination.find_overlaps(
            docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item)]), SeedConfig(), 0
        )
        assert_rows_equal(overlaps_df, [(1, 7, 100_000, 100_030, 0)])

    assert measure_shuffle_bytes(spark, run_search) < 100 * 100_000


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SeedConfig(masks=("111111",))
    assert SeedConfig(masks=("11001011",)).lead == 5
