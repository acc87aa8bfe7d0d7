"""Tests for language identification accuracy on held-out texts and flagging of ambiguous texts."""

from __future__ import annotations

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakewarden.llm import language, queries
from tests.compare import assert_rows_equal
from tests.helpers import make_df
from tests.llm.texts import LANGUAGES, EDGE_CASE_TEXTS, documents, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = rng.choices(LANGUAGES, weights=[20, 4, 2, 1], k=600)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (600, None, "aa"),
        (601, "", "bb"),
        (602, generate_text(rng, 40, "cc"), None),
        rows[0],
    ]
    return language.fit_languages(
        make_df(spark, LABELLED_SCHEMA, rows), docs_per_language=100
    )


def predict_languages(model, texts):
    return model.predict(
        pa.array(texts, pa.string()), language.MIN_LOSS_RATIO
    ).to_pylist()


@pytest.mark.parametrize("words", [3, 50, 50_000])
def test_predicts_language_of_unseen_texts(model, words):
    rng = random.Random(words)
    langs = LANGUAGES * (1 if words > 1000 else 25)
    predictions = predict_languages(
        model, [generate_text(rng, words, lang).upper() for lang in langs]
    )
    assert (
        np.mean([pred["lang_pred"] == lang for pred, lang in zip(predictions, langs)])
        >= 0.97
    )
    assert all(0 <= pred["score"] <= 1 for pred in predictions)


def test_error_correction_tolerates_one_inverted_classifier(model):
    flipped_weights = model.weights * np.r_[
        -1, np.ones(model.code.shape[1] - 1)
    ].astype(np.float32)
    texts = [generate_text(random.Random(2), 60, lang) for lang in LANGUAGES]
    predictions = predict_languages(replace(model, weights=flipped_weights), texts)
    assert tuple(pred["lang_pred"] for pred in predictions) == LANGUAGES


def test_long_text_is_classified_without_truncation(model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 3000, 'aa')} {generate_text(rng, 30_000, 'bb')}"
    assert predict_languages(model, [text])[0]["lang_pred"] == "bb"


def test_flags_some_mixed_language_texts_as_ambiguous(model):
    rng = random.Random(4)
    texts = [
        f"{generate_text(rng, n, 'aa')} {generate_text(rng, 400 - n, 'cc')}"
        for n in range(0, 401, 4)
    ]
    flags = [pred["ambiguous"] for pred in predict_languages(model, texts)]
    assert any(flags) and not any(flags[:15] + flags[-15:])


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    unambiguous = generate_text(random.Random(5), 30, "cc")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 + 34 😀"),
        (21, unambiguous),
        (21, unambiguous),
        (None, unambiguous),
    ]
    docs_df = documents(spark, rows, ["score", "ambiguous"])
    predictions_df = language.identify_languages(docs_df, model)
    assert predictions_df.count() == len(rows)
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score", "ambiguous"
    )
    assert_rows_equal(
        undetermined_df, [(doc_id, 0.0, True) for doc_id in (0, 1, 2, 20)]
    )
    identified_df = language.drop_unidentified(docs_df, model).filter(
        "(doc_id BETWEEN 3 AND 19) IS NOT TRUE"
    )
    assert_rows_equal(
        identified_df,
        [(doc_id, unambiguous, "score", "ambiguous") for doc_id in (21, 21, None)],
    )
    assert language.identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [
        ([], {"lang_pred": "und", "score": 0.0, "ambiguous": True}),
        ([(1, "ka ki", "aa")], {"lang_pred": "aa", "score": 1.0, "ambiguous": False}),
        (
            [(1, "ka", "aa"), (2, "ka", "bb")],
            {"lang_pred": "aa", "score": 0.5, "ambiguous": True},
        ),
    ],
)
def test_predicts_with_zero_one_or_tied_languages(spark, rows, wanted):
    assert predict_languages(
        language.fit_languages(make_df(spark, LABELLED_SCHEMA, rows)), ["ka"]
    ) == [wanted]


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (6, 16), (7, 10), (200, 15)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codewords = language.build_codewords(count)
    hamming_distances = (codewords[:, None] != codewords[None]).sum(axis=2)
    assert hamming_distances[~np.eye(count, dtype=bool)].min() >= distance
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_classifier_weights_match_log_odds_from_full_count_matrix(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, 200, lang) for lang in LANGUAGES]
    fitted = language.fit_languages(
        make_df(spark, LABELLED_SCHEMA, list(zip(range(4), texts, LANGUAGES)))
    )
    counts = np.array(
        [row for _, row in language._count_ngrams(np.arange(4), pa.array(texts))]
    )
    freqs = counts / counts.sum(axis=1, keepdims=True)
    smoothing = 1 / counts.sum()
    for bit, is_positive in enumerate(fitted.code.T > 0):
        log_odds = np.log(
            (freqs[is_positive].mean(axis=0) + smoothing)
            / (freqs[~is_positive].mean(axis=0) + smoothing)
        )
        pos_scores = freqs[is_positive] @ log_odds
        neg_scores = freqs[~is_positive] @ log_odds
        expected = (2 * log_odds - pos_scores.min() - neg_scores.max()) / (
            pos_scores.mean() - neg_scores.mean()
        )
        assert np.allclose(
            fitted.weights[:-1, bit], expected * counts.any(axis=0), atol=1e-5
        )


def test_fits_hundreds_of_languages_and_max_languages_drops_rarest(spark):
    rng = random.Random(7)
    vocabs = [
        ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(9)]
        for _ in range(600)
    ]
    rows = [
        (doc_id, " ".join(vocab), f"l{doc_id}") for doc_id, vocab in enumerate(vocabs)
    ]
    docs_df = make_df(spark, LABELLED_SCHEMA, [*rows, rows[77]])
    predictions = predict_languages(
        language.fit_languages(docs_df), [" ".join(vocab[2:] * 2) for vocab in vocabs]
    )
    assert (
        np.mean([pred["lang_pred"] == row[2] for pred, row in zip(predictions, rows)])
        > 0.95
    )
    assert language.fit_languages(docs_df, max_languages=2).languages == ("l0", "l77")


def test_held_out_accuracy_on_sample_export(spark, sample_export):
    labelled_df = spark.read.parquet(f"{sample_export}/documents.parquet")
    predictions_df = (
        queries.document_languages(spark, sample_export)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
    held_out = [
        row
        for row in labelled_df[["doc_id"]].collect()
        if zlib.crc32(b"%d" % row) % 3 == 1
    ]
    assert_rows_equal(predictions_df.select("doc_id"), held_out)
