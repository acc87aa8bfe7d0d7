"""Language identification with error-correcting output codes.

Each language has a codeword, and each bit has a binary classifier over hashed byte n-grams that
separates the languages with that bit set from the rest. A text is assigned the language whose
codeword is closest to the classifier outputs, so a few bit errors are tolerated. Decoding uses an
exponential loss weighted by each classifier's reliability for each language (Escalera, Pujol
and Radeva, "On the decoding process in ternary error-correcting output codes", 2010).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, expr

from lakewarden.llm.batches import (
    EncodedWords,
    with_small_arrow_batches,
    chunk_by_bytes,
    to_byte_buffers,
    segment_sums,
    split_words,
)
from lakewarden.llm.expressions import (
    CELL_SCHEMA,
    literal_table,
    hash_to_unit_interval,
    sum_cells,
)
from lakewarden.sources.scratch import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5_000

# A prediction is ambiguous unless the second-best loss is at least this multiple of the best.
MIN_LOSS_RATIO = 1.25

# Together these cap the model sent to the executors at about 120 MB.
MAX_LANGUAGES = 2048
_BUCKET_BITS = 18

_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 5
_CHUNK_BYTES = 2**20
_BITS_PER_BATCH = 8
_BUCKETS_PER_BATCH = 4096

# Pseudo-count of zero-weight n-grams that shrinks outputs, lowering confidence for short texts.
_SMOOTHING_NGRAMS = 10
_STEEPNESS = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Codewords of +1 and -1, n-gram weights per bit, and loss weights per language and bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the classifier output for each text and bit, typically close to +1 or -1."""
        words = split_words(pc.utf8_lower(texts))
        buckets, word_lengths = _hash_char_ngrams(words)
        per_word = segment_sums(
            sum((ids < _BUCKETS).astype(np.int64) for ids in buckets), word_lengths
        )
        ngram_counts = segment_sums(per_word[words.ids], words.lengths)
        sums = np.zeros((len(texts), self.code.shape[1]))
        for start in range(0, self.code.shape[1], _BITS_PER_BATCH):
            bit_slice = slice(start, start + _BITS_PER_BATCH)
            batch_weights = np.ascontiguousarray(self.weights[:, bit_slice])
            per_byte = batch_weights.take(buckets[0], axis=0)
            for ids in buckets[1:]:
                per_byte += batch_weights.take(ids, axis=0)
            per_word = segment_sums(per_byte, word_lengths)
            sums[:, bit_slice] = segment_sums(
                per_word.take(words.ids, axis=0), words.lengths
            )
        return sums / (ngram_counts + _SMOOTHING_NGRAMS)[:, None]

    def losses(self, outputs: np.ndarray) -> np.ndarray:
        """Return the weighted loss between each text's outputs and each language's codeword."""
        pos_loss = np.exp(-_STEEPNESS * outputs.clip(-2, 2))
        pos_weights = self.reliability * (self.code > 0)
        return (
            pos_loss @ pos_weights.T
            + (1 / pos_loss) @ (self.reliability - pos_weights).T
        )

    def predict(self, texts: pa.Array, min_loss_ratio: float) -> pa.StructArray:
        """Return `lang_pred`, `score` and `ambiguous` for each text."""
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        losses = np.full((len(texts), len(self.languages) + 2), np.inf)
        losses[:, : len(self.languages)] = self.losses(self.outputs(texts))
        inverse_losses = 1 / np.maximum(losses, 1e-12)
        second_best, best = np.sort(inverse_losses)[:, -2:].T
        labels = np.array([*self.languages, UNDETERMINED], dtype=object)
        return pa.StructArray.from_arrays(
            [
                pa.array(
                    labels[np.where(is_scorable, inverse_losses.argmax(axis=1), -1)],
                    pa.string(),
                ),
                pa.array(
                    np.where(
                        is_scorable, best / inverse_losses.sum(axis=1).clip(1e-300), 0.0
                    )
                ),
                pa.array(~is_scorable | (best < min_loss_ratio * second_best)),
            ],
            ["lang_pred", "score", "ambiguous"],
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive for up to 6, else the best random code."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.repeat(
        2 * (np.arange(num_languages) % 2)[:, None] - 1, num_bits, axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: np.triu(code.astype(np.float32) @ code.T + num_bits, 1).max(),
    )


def fit_languages(
    docs: DataFrame,
    key_col: str = "doc_id",
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns of a stratified sample of labelled rows.

    The sample has about `docs_per_language` documents for each of the `max_languages` most
    frequent labels. Documents are sampled by a hash of `key_col` and never truncated. Rows with a
    null `lang` are ignored, and all languages are weighted equally. With no labelled rows, the
    model predicts every text as undetermined.
    """
    labelled_df = docs.filter(col("lang").isNotNull())
    lang_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    lang_counts = sorted(map(tuple, lang_counts_df.take(max_languages)))
    fractions_df = literal_table(
        docs.sparkSession,
        [
            (lang, row, docs_per_language / num_docs)
            for row, (lang, num_docs) in enumerate(lang_counts)
        ],
        "lang string, row int, share double",
    )
    sample_df = materialize(
        labelled_df.select(
            "lang",
            col("text").cast("string"),
            hash_to_unit_interval(key_col).alias("draw"),
        )
        .join(broadcast(fractions_df), "lang")
        .filter("draw < share")
        .select("row", "text")
    )

    code = build_codewords(len(lang_counts))
    cells_df = _compute_language_cells(sample_df, _count_ngrams, _BUCKETS)
    counts_df = materialize(cells_df.groupBy("cell").agg(F.sum("n").alias("n")))
    languages = tuple(lang for lang, _ in lang_counts)
    model = LanguageModel(
        languages, code, _fit_bit_classifiers(counts_df, code), np.ones(code.shape)
    )

    def count_correct_bits(
        rows: np.ndarray, texts: pa.Array
    ) -> Iterator[tuple[int, np.ndarray]]:
        is_correct = model.outputs(texts) * code[rows] > 0
        return ((row, is_correct[rows == row].sum(axis=0)) for row in np.unique(rows))

    num_correct = (
        sum_cells(
            _compute_language_cells(sample_df, count_correct_bits, code.shape[1]),
            code.shape,
        )
        + 1
    )
    return replace(
        model, reliability=num_correct / num_correct.sum(axis=1, keepdims=True)
    )


def predict_language(
    text_col: str, model: LanguageModel, min_loss_ratio: float = MIN_LOSS_RATIO
) -> Column:
    """Return a struct of `lang_pred`, `score` and `ambiguous`, based only on the full text.

    `score` is the predicted language's inverse loss, normalised over all languages. Ties go to the
    first language in code point order and are marked ambiguous. A text that is null or has no
    letters is "und" with score 0, and is also marked ambiguous.
    """

    @arrow_udf("struct<lang_pred string, score double, ambiguous boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk] for chunk in chunk_by_bytes(texts, _CHUNK_BYTES))
        return pa.concat_arrays(
            [model.predict(chunk, min_loss_ratio) for chunk in chunks]
        )

    return predict(col(text_col).cast("string"))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `predict_language` fields as columns, keeping all rows and duplicates."""
    prediction = predict_language(text_col, model)
    fields = {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    return with_small_arrow_batches(docs).withColumns(fields)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Keep only rows with an unambiguous language prediction, leaving the columns unchanged."""
    return with_small_arrow_batches(docs).filter(
        ~predict_language(text_col, model)["ambiguous"]
    )


def _hash_char_ngrams(words: EncodedWords) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams starting at each byte of the distinct words.

    Returns one array of bucket ids per n-gram length, and each padded word's length in bytes.
    Words are padded with spaces, and ASCII digits and punctuation are treated as spaces. Positions
    where no n-gram of that length starts get the sentinel bucket `_BUCKETS`.
    """
    space, empty = (pa.scalar(text, words.vocabulary.type) for text in (" ", ""))
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(space, words.vocabulary, space, empty)
    )
    size = len(data)
    is_letter = np.pad(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))),
        (0, _MAX_NGRAM_LENGTH),
    )
    data = (np.pad(data, (0, _MAX_NGRAM_LENGTH)) * is_letter).astype(np.uint32)

    buckets = []
    hashes = np.zeros(size, np.uint32)
    is_valid = is_letter[:size]
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + data[shift : shift + size] + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        if shift == 1:
            is_valid = is_valid | is_letter[1 : size + 1]
        elif shift > 1:
            is_valid = is_valid & is_letter[shift - 1 : shift - 1 + size]
        buckets.append(
            np.where(
                is_valid, hashes >> np.uint32(32 - _BUCKET_BITS), np.uint32(_BUCKETS)
            )
        )
    return buckets, np.diff(offsets)


def _count_ngrams(
    rows: np.ndarray, texts: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    for row in np.unique(rows):
        words = split_words(pc.utf8_lower(texts.filter(rows == row)))
        buckets, word_lengths = _hash_char_ngrams(words)
        frequencies = np.bincount(words.ids, minlength=len(word_lengths)).repeat(
            word_lengths
        )
        yield row, sum(np.bincount(ids, frequencies, _BUCKETS + 1) for ids in buckets)[
            :_BUCKETS
        ]


def _compute_language_cells(
    sample_df: DataFrame, count_fn: Callable, width: int
) -> DataFrame:
    """Apply `count_fn` to each chunk of texts and emit its per-language counts as `CELL_SCHEMA`."""

    def emit_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
                for row, counts in count_fn(
                    batch["row"][chunk].to_numpy(), batch["text"][chunk]
                ):
                    nonzero = np.flatnonzero(counts)
                    cell = int(row) * width + nonzero
                    n = counts[nonzero].astype(np.int64)
                    yield pa.record_batch({"cell": cell, "n": n})

    return with_small_arrow_batches(sample_df).mapInArrow(emit_cells, CELL_SCHEMA)


def _fit_bit_classifiers(counts_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """Return the log odds per bucket and bit, centred between the bit's two classes and scaled.

    Unseen n-grams get zero weight, so text in an unknown script favours no language. Each task
    computes the log odds for a range of buckets, so the counts are never collected to the driver.
    """
    num_languages, num_bits = code.shape
    per_language_df = counts_df.selectExpr(f"cell div {_BUCKETS} AS cell", "n")
    ngram_totals = sum_cells(per_language_df, (num_languages, 1))
    smoothing = 1 / max(ngram_totals.sum(), 1)
    class_masks = (code > 0, code < 0)

    def compute_log_odds(cells: pa.Table) -> pa.Table:
        rows, buckets = np.divmod(cells["cell"].to_numpy(), _BUCKETS)
        seen_buckets, columns = np.unique(buckets, return_inverse=True)
        freqs = np.zeros((num_languages, len(seen_buckets)))
        freqs[rows, columns] = cells["n"].to_numpy() / ngram_totals[rows, 0]
        pos_probs, neg_probs = (
            freqs.T @ mask / mask.sum(axis=0) + smoothing for mask in class_masks
        )
        log_odds = np.log(pos_probs / neg_probs)
        arrays = {
            "seen": seen_buckets,
            "odds": log_odds.astype(np.float32),
            "typical": freqs @ log_odds,
        }
        return pa.table({name: [array.tobytes()] for name, array in arrays.items()})

    ranges_df = counts_df.withColumn(
        "range", expr(f"cell % {_BUCKETS} div {_BUCKETS_PER_BATCH}")
    )
    schema = "seen binary, odds binary, typical binary"
    weights = np.full((_BUCKETS + 1, num_bits), np.nan, np.float32)
    mean_log_odds = np.zeros(code.shape)
    for result in (
        ranges_df.groupBy("range").applyInArrow(compute_log_odds, schema).collect()
        if num_bits
        else ()
    ):
        seen_buckets = np.frombuffer(result.seen, np.int64)
        weights[seen_buckets] = np.frombuffer(result.odds, np.float32).reshape(
            len(seen_buckets), num_bits
        )
        mean_log_odds += np.frombuffer(result.typical).reshape(code.shape)
    for bit, is_positive in enumerate(class_masks[0].T):
        pos_scores = mean_log_odds[is_positive, bit]
        neg_scores = mean_log_odds[~is_positive, bit]
        centre = (pos_scores.min() + neg_scores.max()) / 2
        scale = (pos_scores.mean() - neg_scores.mean()) / 2
        weights[:, bit] = np.nan_to_num((weights[:, bit] - centre) / max(scale, 1e-9))
    return weights
