"""Tests that scores match an in-memory n-gram model and learned weights maximise the likelihood."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lakewarden.llm import interpolation, ngram_counts, queries
from tests.compare import assert_rows_equal, collect_rows
from tests.helpers import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)

SMALL_SIZE_OPTIONS = {"block_bytes": 3000, "tokens_per_shard": 900}


def ngrams(text, n):
    tokens = [None] * (n - 1) + split_words(ascii_lower(text)) + [" end"]
    return list(zip(*(tokens[shift:] for shift in range(n))))


class ReferenceModel:
    def __init__(self, texts, order):
        orders = range(1, order + 1)
        self.counts = Counter(
            ngram for text in texts for n in orders for ngram in ngrams(text, n)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.size = sum(len(ngram) == 1 for ngram in self.counts)

    def probability(self, ngram, weights, vocab_size):
        prob = 1 / (vocab_size + 1)
        for n, bucket_weights in enumerate(weights, start=1):
            if context_count := self.contexts[ngram[-n:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                prob = (
                    weight * self.counts[ngram[-n:]] / context_count
                    + (1 - weight) * prob
                )
        return prob

    def score(self, text, weights, vocab_size):
        text_ngrams = ngrams(text, len(weights))
        return sum(
            math.log10(self.probability(ngram, weights, vocab_size))
            for ngram in text_ngrams
        )


def make_synthetic_texts():
    rng = random.Random(1)
    phrases = [generate_text(rng, 4) for _ in range(60)]
    parts = [
        [*rng.choices(phrases, k=rng.randrange(9)), generate_text(rng, 3)]
        for _ in range(300)
    ]
    return [*EDGE_CASE_TEXTS, *map(" ".join, parts), generate_text(rng, 5000)]


@pytest.mark.parametrize(
    ("order", "sizes"),
    [
        (1, {}),
        (2, {}),
        (3, SMALL_SIZE_OPTIONS),
        (2, SMALL_SIZE_OPTIONS | {"fan_out": 4}),
        (3, SMALL_SIZE_OPTIONS | {"fan_out": 3}),
    ],
)
def test_scores_match_reference_model(spark, monkeypatch, order, sizes):
    weights = [
        np.linspace(0.2, 0.9, 64) * (np.arange(64) > 0) / n for n in range(1, order + 1)
    ]
    monkeypatch.setattr(interpolation, "learn_weights", lambda *_: weights)
    rows = [*enumerate(make_synthetic_texts()), (3, "one"), (None, "no id")]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5], order
    )
    total_tokens = model.contexts[()]

    def build_expected_row(doc_id, text):
        counts = [model.counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (model.size + 1)))
            for count in counts
        )
        n_known = sum(map(bool, counts))
        score = model.score(text, weights, model.size)
        return (
            doc_id,
            doc_id is None or doc_id % 5 == 0,
            len(counts),
            n_known,
            total_tokens,
            base_score,
            score,
        )

    docs_df = documents(spark, rows, ["role", "score", "block"])
    scores_df = interpolation.score_documents(
        docs_df, col("doc_id") % 5 > 0, order, **sizes
    )
    assert_rows_equal(scores_df, [build_expected_row(*row) for row in rows])


def test_learned_weights_maximise_tuning_likelihood(spark):
    rows = [
        (doc_id, text, doc_id % 3) for doc_id, text in enumerate(make_synthetic_texts())
    ]
    docs_df = make_df(spark, "doc_id long, text string, role int", rows).repartition(3)
    corpus = ngram_counts.count_ngrams(docs_df, 2, **SMALL_SIZE_OPTIONS)
    weights = interpolation.learn_weights(corpus, 2)
    model = ReferenceModel(
        [text for _, text, role in rows if role == ngram_counts.COUNTED], 2
    )
    tuning_texts = [text for _, text, role in rows if role == ngram_counts.TUNING]

    def log_likelihood(candidate_weights):
        return sum(
            model.score(text, candidate_weights, corpus.vocabulary)
            for text in tuning_texts
        )

    for order in (1, 2):
        lower_orders = weights[: order - 1]
        learned = weights[order - 1]
        for perturbed in (learned * 0.9, learned + (1 - learned) * 0.2):
            assert log_likelihood([*lower_orders, learned]) > log_likelihood(
                [*lower_orders, perturbed]
            )


def fit_reference_weights(model, tuning_texts, order, vocab_size):
    """Fit interpolation weights with per-token expectation-maximisation (EM), without rounding."""
    weights = []
    for n in range(1, order + 1):
        probs_by_bucket = {}
        for ngram in (ngram for text in tuning_texts for ngram in ngrams(text, n)):
            if context_count := model.contexts[ngram[:-1]]:
                prob_pair = model.counts[ngram] / context_count, model.probability(
                    ngram, weights, vocab_size
                )
                probs_by_bucket.setdefault(context_count.bit_length(), []).append(
                    prob_pair
                )
        bucket_weights = {}
        for bucket, prob_pairs in probs_by_bucket.items():
            (mle_probs, lower_order_probs), weight = np.array(prob_pairs).T, 0.5
            for _ in range(200):
                responsibilities = (
                    weight
                    * mle_probs
                    / (weight * mle_probs + (1 - weight) * lower_order_probs)
                )
                weight = (responsibilities.sum() + 1) / (len(prob_pairs) + 2)
            bucket_weights[bucket] = weight
        weights.append(bucket_weights)
    return weights


def test_learned_weights_match_reference_em(spark):
    rows = [
        (doc_id, text, doc_id % 3) for doc_id, text in enumerate(make_synthetic_texts())
    ]
    docs_df = make_df(spark, "doc_id long, text string, role int", rows).repartition(3)
    corpus = ngram_counts.count_ngrams(docs_df, 3, **SMALL_SIZE_OPTIONS, fan_out=4)
    model = ReferenceModel(
        [text for _, text, role in rows if role == ngram_counts.COUNTED], 3
    )
    tuning_texts = [text for _, text, role in rows if role == ngram_counts.TUNING]
    reference_weights = fit_reference_weights(model, tuning_texts, 3, corpus.vocabulary)
    for actual, expected in zip(
        interpolation.learn_weights(corpus, 3), reference_weights, strict=True
    ):
        assert {bucket: actual[bucket] for bucket in expected} == pytest.approx(
            expected, abs=5e-3
        )


@pytest.mark.parametrize("shards", [1, 90, 9_000, 90_000, 20_000_000])
def test_routing_tree_bounds_fan_out_and_routes_keys_to_owning_shard(shards):
    tree = ngram_counts.RoutingTree.to(shards)
    parent = 0
    assert tree.levels <= 2 and shards <= tree.width**tree.levels < 1.1 * shards
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64))
    for level in range(1, tree.levels + 1):
        partitions = tree.cut(keys, level, parent)
        assert len(partitions) <= max(90, math.isqrt(shards) + 1)
        assert np.array_equal(
            np.concatenate([keys[partition] for partition in partitions.values()]), keys
        )
        parent = max(partitions)
        keys = keys[partitions[parent]]
    assert {int(key) * tree.width**tree.levels >> 64 for key in keys} == {parent}


def test_text_longer_than_block_is_not_truncated(spark):
    rows = [(1, generate_text(random.Random(2), 100_000) + " last"), (2, "last unseen")]
    scores_df = interpolation.score_documents(
        documents(spark, rows), col("doc_id") == 1, block_bytes=3000
    )
    assert_rows_equal(
        scores_df.select("doc_id", "n_tokens", "n_known"),
        [(1, 100_002, 100_002), (2, 3, 2)],
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = interpolation.score_documents(
        documents(spark, [(1, "a b")]), lit(False)
    )
    assert_rows_equal(scores_df, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert interpolation.score_documents(documents(spark, []), lit(True)).isEmpty()


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_export):
    scores_df = queries.language_model_scores(spark, sample_export)
    for doc_id, held_out in collect_rows(scores_df.select("doc_id", "held_out")):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 1)
    scores_df = scores_df.filter("held_out")
    ((gain_per_token, improved_fraction),) = collect_rows(
        scores_df.selectExpr(
            "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
        )
    )
    assert gain_per_token > 0.1 and improved_fraction > 0.9
