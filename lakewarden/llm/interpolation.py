"""Score texts with an n-gram language model smoothed by deleted interpolation.

A token's probability recursively interpolates each order's maximum-likelihood estimate with the
lower-order model, down to a uniform distribution over the vocabulary plus one unknown token. The
interpolation weight depends on the context count, bucketed by powers of two. Weights are learned by
expectation-maximisation on a tuning split of the training documents, which is excluded from the
counts during tuning (Jelinek and Mercer, 1980). Scoring uses counts from all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lakewarden.llm.batches import segment_sums, decompress_ints
from lakewarden.llm.expressions import CELL_SCHEMA, hash_to_unit_interval, sum_cells
from lakewarden.llm.ngram_counts import (
    COUNTED,
    SCORED,
    TUNING,
    CountedCorpus,
    CorpusTotals,
    count_ngrams,
    lag_within_documents,
    unpack_counts,
)

ORDER = 2
TUNING_FRACTION = 0.1

_BUCKETS = 64
_ITERATIONS = 200

# Likelihood ratios are binned in log2 steps of 1/32, from 2**-64 to 2**64, which keeps the
# histogram small for any corpus. Step 0 represents a ratio of 0.
_STEPS_PER_DOUBLING, _STEPS = 32, 4096


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    tuning_fraction: float = TUNING_FRACTION,
    **sizes: int,
) -> DataFrame:
    """Score every `text` with a model trained on the rows where `is_training` is true.

    ASCII letters are lower-cased. Text is split on ASCII whitespace and an end token is appended,
    so a null or empty text has one token. Each output row has `doc_id`, `held_out` (true if not
    used for training), `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (total
    training tokens), `score` (log10 probability) and `base_score` (a unigram baseline with add-0.5
    smoothing).

    Duplicate rows are counted and scored separately, and other columns are ignored. With no
    training rows, every token is unknown and both scores are 0. Empty input gives empty output,
    and texts are never truncated. `sizes` is forwarded to `count_ngrams`.
    """
    if order < 1:
        raise ValueError("the order must be 1 or more")
    training_role = when(
        hash_to_unit_interval("doc_id") < tuning_fraction, TUNING
    ).otherwise(COUNTED)
    role = when(is_training, training_role).otherwise(SCORED).alias("role")
    corpus = count_ngrams(
        docs.select("doc_id", col("text").cast("string"), role), order, **sizes
    )
    weights = learn_weights(corpus, order)
    totals = corpus.totals
    vocab_size = corpus.vocabulary

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i in ((batch, i) for batch in batches for i in range(len(batch))):
            lengths = decompress_ints(batch["lengths"][i].as_py())
            counts = [unpack_counts(packed) for packed in batch["counts"][i].as_py()]
            base_probs = (counts[0] + 0.5) / (totals.tokens + 0.5 * (vocab_size + 1))
            probs = _interpolate(
                _iter_mle_estimates(counts, lengths, totals), weights, vocab_size
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"][i].values,
                    "held_out": decompress_ints(batch["roles"][i].as_py()) == SCORED,
                    "n_tokens": lengths,
                    "n_known": segment_sums(counts[0].clip(max=1), lengths),
                    "train_tokens": np.full(len(lengths), totals.tokens),
                    "base_score": segment_sums(np.log10(base_probs), lengths),
                    "score": segment_sums(np.log10(probs), lengths),
                }
            )

    return corpus.blocks.drop("deleted").mapInArrow(
        score_blocks,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double",
    )


def learn_weights(corpus: CountedCorpus, order: int) -> list[np.ndarray]:
    """Learn per-bucket interpolation weights for orders 1 to `order` from all tuning tokens."""
    weights = []
    for _ in range(order):
        weights.append(
            maximize_likelihood(_likelihood_ratio_histogram(corpus, tuple(weights)))
        )
    return weights


def maximize_likelihood(histogram: np.ndarray) -> np.ndarray:
    """Fit one weight per bucket by expectation-maximisation over a likelihood ratio histogram.

    Add-one smoothing on both mixture components keeps the weights away from 0 and 1. An empty
    bucket inherits the previous bucket's weight. Bucket 0 (unseen contexts) has weight 0.
    """
    bucket, step = np.nonzero(histogram)
    ratio = np.where(step > 0, np.exp2((step - _STEPS / 2) / _STEPS_PER_DOUBLING), 0)
    token_counts = histogram.sum(axis=1)
    weights = np.full(len(histogram), 0.5)
    for _ in range(_ITERATIONS):
        weighted_ratio = weights[bucket] * ratio
        expected = (
            histogram[bucket, step]
            * weighted_ratio
            / (weighted_ratio + 1 - weights[bucket])
        )
        weights = (np.bincount(bucket, expected, len(histogram)) + 1) / (
            token_counts + 2
        )
    weights = weights[
        np.maximum.accumulate(np.arange(len(histogram)) * (token_counts > 0))
    ]
    weights[0] = 0
    return weights


def _iter_mle_estimates(
    counts: Sequence[np.ndarray], lengths: np.ndarray, totals: CorpusTotals
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the per-token maximum-likelihood estimates and context buckets for each order."""
    context_counts = np.full(len(counts[0]), totals.tokens)
    for ngram_counts in counts:
        yield ngram_counts / context_counts.clip(min=1), np.frexp(context_counts)[1]
        context_counts = lag_within_documents(ngram_counts, lengths, totals.docs)


def _interpolate(
    estimates: Iterator[tuple[np.ndarray, np.ndarray]],
    weights: Sequence[np.ndarray],
    vocab_size: int,
) -> np.ndarray | float:
    """Return token probabilities interpolated over the first `len(weights)` orders."""
    probs = 1 / (vocab_size + 1)
    for bucket_weights, (estimate, bucket) in zip(weights, estimates):
        probs = probs + bucket_weights[bucket] * (estimate - probs)
    return probs


def _likelihood_ratio_histogram(
    corpus: CountedCorpus, weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Count tuning tokens by bucket and by likelihood ratio of the next order to lower orders."""
    totals = corpus.deleted_totals
    vocab_size = corpus.vocabulary

    def count_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            lengths = decompress_ints(block["lengths"])[
                decompress_ints(block["roles"]) == TUNING
            ]
            counts = [unpack_counts(packed) for packed in block["deleted"]]
            estimates = _iter_mle_estimates(counts, lengths, totals)
            lower_order_probs = _interpolate(estimates, weights, vocab_size)
            estimate, bucket = next(estimates)
            log_ratio = np.log2(np.maximum(estimate / lower_order_probs, 1e-300))
            step = np.rint(log_ratio * _STEPS_PER_DOUBLING + _STEPS / 2).clip(
                0, _STEPS - 1
            )
            cell, n = np.unique(
                bucket * _STEPS + step.astype(np.int64), return_counts=True
            )
            yield pa.record_batch({"cell": cell, "n": n})

    cells_df = corpus.blocks.select("roles", "lengths", "deleted").mapInArrow(
        count_ratios, CELL_SCHEMA
    )
    return sum_cells(cells_df, (_BUCKETS, _STEPS))
