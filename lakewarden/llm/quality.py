"""Quality filtering: text statistics, two fixed rules, and a decision list learned from labels.

All statistics are row-level array and string expressions, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lakewarden.llm.decision_list import MAX_EXAMPLES, Rule, first_match, learn_rules
from lakewarden.llm.expressions import let, text_or_empty
from lakewarden.operators.joins import lookup_join
from lakewarden.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_NGRAM_SIZE = 3

# Ratio features available to the rules, as (numerator, denominator) column names.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = (*_RATIOS, "n_words")


def compute_text_statistics(
    docs: DataFrame, key_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's key, full-text counts, derived ratios and `base_failed` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_symbols`
    counts the characters `#*$%&|<>`. `n_lines` counts non-blank lines and `n_dup_lines` those
    that duplicate an earlier line. `n_repeat_words` counts the words covered by any trigram that
    occurs more than once. A text fails the base rules if it has fewer than 50 words or more than
    half of them are in repeated trigrams.

    Null text is treated as empty, and a ratio with a zero denominator is 0. Duplicate rows are
    preserved, and other columns are ignored.
    """
    body = col("body")
    words = array_remove(split(regexp_replace(body, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(
        split(body, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    counts = (
        docs.select(key_col, text_or_empty(text_col).alias("body"))
        .select(
            key_col,
            let(words, _word_counts).alias("words"),
            let(lines, _line_counts).alias("lines"),
            regexp_replace(body, r"[^#*$%&|<>!\p{Lu}]+", "").alias("marks"),
        )
        .select(
            key_col,
            "words.*",
            "lines.*",
            _count("marks", "#*$%&|<>").alias("n_symbols"),
            _count("marks", "!").alias("n_exclamations"),
            _count("marks", r"\p{Lu}").alias("n_capitals"),
        )
    )
    ratios = {
        name: col(num) / greatest(denom, lit(1))
        for name, (num, denom) in _RATIOS.items()
    }
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return counts.withColumns({**ratios, "base_failed": base_failed})


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> list[Rule]:
    """Learn rules that reject documents labelled 0, training on those that pass the base rules.

    Null labels and labels for unknown documents are ignored. A document with conflicting labels
    is treated as good. Training uses at most `max_examples` labelled documents.
    """
    targets = labels.groupBy(key_col).agg(
        (F.max(col(label_col).cast("int")) == 0).alias("bad")
    )
    examples = lookup_join(statistics.filter(~col("base_failed")), targets, [key_col])
    return learn_rules(examples, STATISTICS, "bad", key_col, max_examples)


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `kept` flag and `rejected_by`, which is "base", the first matching rule, or null."""
    reason = when(col("base_failed"), "base").otherwise(first_match(rules, statistics))
    return statistics.withColumns({"kept": reason.isNull(), "rejected_by": reason})


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Learn rules from the labels and return each document's statistics and classification.

    The text is scanned once. Without usable labels only the base rules apply. Empty input
    returns an empty result.
    """
    statistics = materialize(compute_text_statistics(docs))
    rules = learn_quality_rules(statistics, labels, max_examples=max_examples)
    return apply_quality_rules(statistics, rules)


def _count(column: str, char_class: str) -> Column:
    return length(regexp_replace(column, f"[^{char_class}]+", "")).cast("long")


def _line_counts(lines: Column) -> Column:
    total = size(lines).cast("long")
    return struct(
        total.alias("n_lines"),
        (total - size(array_distinct(lines))).alias("n_dup_lines"),
    )


def _word_counts(words: Column) -> Column:
    repeat_count = when(
        size(words) > _NGRAM_SIZE,
        let(
            _position_mask(words), lambda mask: _count_repeated_ngram_words(words, mask)
        ),
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        coalesce(repeat_count, lit(0)).cast("long").alias("n_repeat_words"),
    )


def _position_mask(words: Column) -> Column:
    """Return a bitmask with just enough low bits to hold any word position."""
    return F.pow(lit(2), length(F.bin(size(words)))).cast("long") - 1


def _count_repeated_ngram_words(words: Column, mask: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting makes equal n-grams adjacent, and their words are then compared to rule out hash
    collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            words[start + offset if offset else start] for offset in range(_NGRAM_SIZE)
        ]

    def unpack_position(entry: Column) -> Column:
        return entry.bitwiseAND(mask).cast("int")

    def find_duplicate_positions(entries: Column) -> Column:
        def get_pair_positions(index: Column) -> list[Column]:
            return [
                unpack_position(entries[index - 1]),
                unpack_position(entries[index]),
            ]

        def is_duplicate(index: Column) -> Column:
            same_hash = entries[index - 1].bitwiseOR(mask) == entries[index].bitwiseOR(
                mask
            )
            previous, current = (
                array(*get_ngram(start)) for start in get_pair_positions(index)
            )
            return same_hash & (previous == current)

        duplicate_indices = F.filter(sequence(lit(1), size(entries) - 1), is_duplicate)
        return flatten(
            transform(
                duplicate_indices, lambda index: array(*get_pair_positions(index))
            )
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(_NGRAM_SIZE))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    entries = transform(
        sequence(lit(0), size(words) - _NGRAM_SIZE),
        lambda start: xxhash64(*get_ngram(start)).bitwiseOR(mask) - mask + start,
    )
    return let(
        sort_array(let(sort_array(entries), find_duplicate_positions)),
        count_covered_words,
    )
