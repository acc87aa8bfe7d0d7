"""Text statistics match a pure-Python reference, and learned rules recover the labelling logic."""

from __future__ import annotations

import math
import random
from collections import Counter

from lakewarden.llm import queries
from lakewarden.llm.decision_list import first_match, learn_rules
from lakewarden.llm.expressions import hash_to_unit_interval
from lakewarden.llm.quality import classify_quality, compute_text_statistics
from tests.compare import assert_rows_equal
from tests.helpers import get_executed_plan, make_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"


def counted(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "ab", "A", "#|", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 70_000), "a a a a", "a bc d ab c d"]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    stats_df = compute_text_statistics(
        documents(spark, rows, ["words", "body", "n_words", "marks"])
    )
    assert_rows_equal(
        stats_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *counted(text)) for doc_id, text in rows],
    )


def test_statistics_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_executed_plan(
        compute_text_statistics(
            spark.range(9).selectExpr("id AS doc_id", "'a' AS text")
        )
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_learns_conjunction_and_single_threshold_despite_label_noise(spark):
    rng = random.Random(2)
    points = [
        (row_id, rng.random(), rng.random(), rng.random()) for row_id in range(3000)
    ]
    true_labels = [(x > 0.6 and y < 0.4) or z > 0.9 for _, x, y, z in points]
    rows = [
        (*point, is_bad != (rng.random() < 0.03))
        for point, is_bad in zip(points, true_labels)
    ]
    df = make_df(spark, "id long, x double, y double, z double, bad boolean", rows)
    rules = learn_rules(df.filter("id < 2000"), ["x", "y", "z"], "bad", "id")
    predictions_df = df.filter("id >= 2000").select(
        "id", first_match(rules, df).isNotNull()
    )
    assert (
        sum(
            true_labels[row_id] == rejected
            for row_id, rejected in predictions_df.collect()
        )
        >= 970
    )
    assert len(rules) <= 6
    repartitioned_df = df.filter("id < 2000").repartition(5)
    assert rules == learn_rules(repartitioned_df, ["x", "y", "z"], "bad", "id")
    assert not learn_rules(df, ["x", "y", "z"], "bad", "id", max_examples=2)


def fit_reference_rules(rows, features):
    """Fit rules by sequential covering, brute-forcing every threshold and pruning point."""

    def covers(rule, row):
        return all(
            (row[feature] > threshold) == above for feature, above, threshold in rule
        )

    def get_covered_labels(rule, subset):
        return [row.bad for row in subset if covers(rule, row)]

    def compute_gain(condition, subset):
        labels = get_covered_labels([condition], subset)
        prior = sum(row.bad for row in subset) / len(subset)
        return sum(labels) and sum(labels) * math.log2(
            sum(labels) / len(labels) / prior
        )

    def score_rule(rule, subset):
        labels = get_covered_labels(rule, subset)
        return (2 * sum(labels) - len(labels)) / (len(labels) + 2)

    def iter_conditions(subset):
        for feature in features:
            values = sorted({row[feature] for row in subset})
            for above in (False, True):
                yield from (
                    (feature, above, (a + b) / 2) for a, b in zip(values, values[1:])
                )

    rules, prune_set, grow_set = (
        [],
        rows[2::3],
        [row for i, row in enumerate(rows) if i % 3 < 2],
    )
    while True:
        candidate, subset = [], grow_set
        while gains := {
            c: gain
            for c in iter_conditions(subset)
            if (gain := compute_gain(c, subset)) > 0
        }:
            candidate.append(max(gains, key=gains.get))
            subset = [row for row in subset if covers(candidate, row)]
        scores = [
            score_rule(candidate[: end + 1], prune_set) for end in range(len(candidate))
        ]
        if max(scores, default=0) <= 0:
            return rules
        rule = candidate[: scores.index(max(scores)) + 1]
        if sum(get_covered_labels(rule, grow_set + prune_set)) < 3:
            return rules
        rules.append(rule)
        grow_set, prune_set = (
            [r for r in split if not covers(rule, r)] for split in (grow_set, prune_set)
        )


def test_learned_rules_match_exhaustive_search(spark):
    rng, rows = random.Random(5), []
    for row_id in range(400):
        x, y, z = (float(rng.randrange(20)) for _ in range(3))
        rows.append(
            (row_id, x, y, z, (x > 11 and y < 9 or z < 3) != (rng.random() < 0.05))
        )
    df = make_df(spark, "id long, x double, y double, z double, bad boolean", rows)
    rules = learn_rules(df, ["x", "y", "z"], "bad", "id")
    actual = [
        [(c.statistic, c.above, c.threshold) for c in rule.conditions] for rule in rules
    ]
    assert len(actual) > 1 and actual == fit_reference_rules(
        df.orderBy(hash_to_unit_interval("id")).collect(), "xyz"
    )


def test_unlabelled_low_quality_documents_are_rejected_by_readable_rule(spark):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 80).replace(" ", "## " if doc_id % 4 == 0 else " ")
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)] + [
        (1, 0),
        (2, None),
        (999, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), (200, None)], ["kept", "bad"])
    classified_df = classify_quality(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    rows_by_id = {row.doc_id: row for row in classified_df.collect()}
    assert [doc_id for doc_id in range(200) if not rows_by_id[doc_id].kept] == list(
        range(0, 200, 4)
    )
    assert rows_by_id[104].rejected_by.startswith("symbols_per_word > ")
    assert rows_by_id[200].rejected_by == "base"


def test_handles_empty_labels_and_documents(spark):
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    docs_df = documents(spark, [(1, generate_text(random.Random(4), 60)), (2, "short")])
    assert_rows_equal(
        classify_quality(docs_df, empty_labels_df).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )
    assert classify_quality(documents(spark, []), empty_labels_df).isEmpty()


def test_predictions_agree_with_sample_labels(spark, sample_export):
    labels_df = spark.read.parquet(f"{sample_export}/labels.parquet")
    classified_df = queries.quality_verdicts(spark, sample_export).filter(
        "NOT base_failed"
    )
    accuracy = (
        classified_df.join(labels_df, "doc_id")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
    )
    assert accuracy > 0.95
