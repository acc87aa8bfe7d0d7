"""Tests that sequence packing assigns every token exactly once and needs little padding."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakewarden.llm import packing, packing_plan, queries
from lakewarden.llm.tokens import Encoder, read_tokenizer
from tests.compare import assert_rows_equal
from tests.helpers import make_df
from tests.llm.texts import LANGUAGES, EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(queries.TOKENIZER_FILE)


def encode_token_ids(tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_contiguous(pieces, window):
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= window
    )
    return 1 - sum(seq_lengths.values()) / (window * len(seq_lengths))


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_segment_encoding_matches_full_text_tokenization(name):
    rng = random.Random(1)
    tokenizer_json = read_tokenizer(name)
    symbols = [*"  \n\t\xa0\x85 aaZé×÷ж語😀'.,1", "'s", "'ll", "<|endoftext|>", " the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(symbols, k=rng.randrange(30))) for _ in range(2000)),
    ]
    encoder = Encoder(tokenizer_json)
    for batch in (texts[:900], texts[900:]):
        ids, token_counts = encoder.encode(pa.array(["skipped", *batch])[1:])
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, token_counts.cumsum()[:-1])
        ]
        assert actual == encode_token_ids(tokenizer_json, batch)


def test_repeat_counts_fit_exactly_solvable_histogram():
    rng = np.random.default_rng(2)
    combinations = packing_plan.enumerate_exact_combinations(np.ones(33, bool))
    triples = {(a, b, c) for a in range(33) for b in range(a + 1) for c in range(b + 1)}
    assert set(map(tuple, combinations)) == {
        triple for triple in triples if sum(triple) == 32
    }

    def build_histogram(repeats):
        return np.bincount(combinations.ravel(), repeats.repeat(3), 33)

    counts = build_histogram(rng.integers(0, 1000, len(combinations)))
    repeats = packing_plan.solve_repeat_counts(combinations, counts)
    assert repeats.min() >= 0 and abs(build_histogram(repeats) - counts)[1:].max() < 0.1


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_minimise_non_negative_least_squares_error(seed):
    counts = np.r_[0, np.random.default_rng(seed).integers(1, 100, 8)].astype(float)
    combinations = packing_plan.enumerate_exact_combinations(counts > 0)
    packing_matrix = np.stack(
        [np.bincount(combination, minlength=9)[1:] for combination in combinations],
        axis=1,
    )
    errors = []
    for active_mask in itertools.product([False, True], repeat=len(combinations)):
        repeats = np.linalg.lstsq(packing_matrix * active_mask, counts[1:])[0]
        if repeats.min() > -1e-9:
            errors.append(
                np.linalg.norm(packing_matrix * active_mask @ repeats - counts[1:])
            )
    repeats = packing_plan.solve_repeat_counts(combinations, counts)
    assert repeats.min() >= 0
    assert np.linalg.norm(packing_matrix @ repeats - counts[1:]) == pytest.approx(
        min(errors), abs=0.01
    )


@cache
def fewest_windows(lengths, window, room=0):
    """Return the minimum number of windows needed, by brute force over all piece orderings."""
    window_counts = []
    for length in set(lengths):
        idx = lengths.index(length)
        needs_new_window = length > room
        remaining = lengths[:idx] + lengths[idx + 1 :]
        room_left = (window if needs_new_window else room) - length
        window_counts.append(
            needs_new_window + fewest_windows(remaining, window, room_left)
        )
    return min(window_counts, default=0)


def test_plan_is_within_one_window_of_optimal():
    rng, extra_windows = random.Random(6), []
    for _ in range(30):
        lengths = tuple(sorted(rng.choices(range(1, 11), k=12)))
        plan = Counter(packing_plan.plan_packing(Counter(lengths), 10))
        assert tuple(sorted(itertools.chain(*plan.elements()))) == lengths
        assert max(map(sum, plan)) <= 10
        extra_windows.append(plan.total() - fewest_windows(lengths, 10))
    assert set(extra_windows) <= {0, 1} and sum(extra_windows) <= 3


@pytest.mark.parametrize(
    ("histogram", "padding"),
    [
        ({length: 10**7 // length for length in range(1, 257)}, 0.001),
        # This histogram cannot be packed using exact-fit combinations alone.
        ({length: 10**9 for length in range(60, 160)}, 0.01),
        ({1: 10**6}, 0.001),
        ({256: 5, 200: 3}, 0.1),
    ],
)
def test_plan_assigns_every_piece_exactly_once(histogram, padding):
    plan = packing_plan.plan_packing(histogram, 256)
    assigned_counts = Counter()
    for lengths, repeats in plan.items():
        assert sum(lengths) <= 256
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == histogram
    total_tokens = sum(length * count for length, count in histogram.items())
    assert 1 - total_tokens / (256 * sum(plan.values())) < padding


def test_documents_can_be_reconstructed_from_packed_sequences(spark, tokenizer):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, rng.randrange(60), rng.choice(LANGUAGES))
            for _ in range(200)
        ),
    ]
    docs_df = documents(spark, enumerate(texts), ["length", "offset", "ids"])
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs_df, tokenizer, window=64), window=64
    )
    pieces = packed_df.collect()
    assert assert_contiguous(pieces, 64) < 0.02

    sequences = {
        row.sequence_id: row.ids
        for row in packing.build_padded_sequences(packed_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64 * 4}
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reconstructed[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        reconstructed[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert reconstructed == {
        doc_id: [*ids, 0]
        for doc_id, ids in enumerate(encode_token_ids(tokenizer, texts))
    }
    assert all(piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces)


def test_packing_ignores_row_order_and_handles_duplicates_and_column_name_collisions(
    spark,
):
    rows = [(i % 290, 0, 5 if i % 3 else 1 + i % 16, "x", "y") for i in range(300)]
    schema = "doc_id long, start long, length long, rank string, offset string"
    pieces_df = make_df(spark, schema, [*rows, (None, 0, 3, "x", "y")])
    packed_df = packing.pack_pieces(pieces_df, window=16)
    assert_contiguous(packed_df.collect(), 16)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    assert_rows_equal(
        packing.pack_pieces(pieces_df.repartition(7), window=16), packed_df
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark, tokenizer):
    assert packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, []), tokenizer)
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing_plan.plan_packing({9: 1}, 8)


def test_sample_export_padding_is_below_two_percent(spark, sample_export):
    assert (
        assert_contiguous(queries.packed_pieces(spark, sample_export).collect(), 1024)
        < 0.02
    )
