"""Tests that each corpus pipeline stage is applied and the remaining documents are packed."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakewarden.llm import queries
from lakewarden.llm.tokens import read_tokenizer
from lakewarden.sources import scratch
from lakewarden.sources.scratch import materialize
from tests.helpers import SimulatedCrash, make_df
from tests.llm.texts import generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def store(spark, corpus_dir, docs, items):
    make_df(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    langs = ["aa", "bb"] * 20
    texts = [
        generate_text(rng, 60_000 if doc_id == 0 else 60, lang)
        for doc_id, lang in enumerate(langs)
    ]
    item = generate_text(rng, 25)
    # The email address is synthetic test data.
    cases = [None, "", "12 34", texts[2].upper(), texts[0] + " ka"]
    cases += [
        f"{generate_text(rng, 60)} {item}",
        f"{generate_text(rng, 60)} ann@example.com",
    ]
    rows = [
        (doc_id, texts[doc_id], lang, None, None, "own")
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (100 + i, text, None, "s", 0, "own") for i, text in enumerate(cases)
    ] + rows[5:6]
    corpus_dir = store(spark, tmp_path, rows, [(1, item), (2, None)])

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.filter("score <> 'own'").isEmpty()
        )
        injected_df = result_df.filter("doc_id = 5 OR doc_id > 99")
        remaining_ids.append(sorted(row.doc_id for row in injected_df.collect()))
        assert result_df.filter("doc_id < 100").select(
            "doc_id"
        ).distinct().count() == len(texts)
        docs_df = result_df
    assert remaining_ids == [
        [5, 5, 103, 104, 105, 106],
        [5, 105, 106],
        [5, 106],
        [5, 106],
    ]

    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert decoded == dict(docs_df.select("doc_id", "text").collect())
    assert "@" in decoded[106] and "ann@example.com" not in decoded[106]


def test_only_last_stage_keeps_its_scratch_table(spark, tmp_path, monkeypatch):
    def drop_first_char(spark, docs_df, corpus_dir):
        return docs_df.selectExpr("doc_id", "substring(text, 2) AS text")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, drop_first_char) for name in "abc"]
    )
    corpus_dir = store(spark, tmp_path, [(1, "words", None, None, None, None)], [])
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "scratch"))
    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert [path.name for path in tmp_path.glob("scratch/*/*")] == ["c"]
    assert result_df.collect() == [(1, "ds")]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    output_dir = str(tmp_path / "out")
    rows = [
        (doc_id, generate_text(rng, 60, "aa"), "aa", None, None, None)
        for doc_id in range(12)
    ]
    corpus_dir = store(
        spark, tmp_path, [*rows, (20, *rows[0][1:]), (21, *[None] * 5)], []
    )

    def fail_if_rerun(*_):
        raise SimulatedCrash

    def fail_in_task(spark, docs_df, sf_dir):
        return docs_df.filter("assert_true(doc_id <> 7) IS NULL")

    stages = dict(corpus_pipeline.STAGES)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", (stages | {"pii": fail_in_task}).items()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_pipeline(spark, corpus_dir, output_dir)
    assert not (tmp_path / "out" / "pii").exists()

    completed_stages = dict.fromkeys(
        ["language_id", "near_dedup", "decontamination"], fail_if_rerun
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", (stages | completed_stages).items())
    counts = corpus_pipeline.run_pipeline(spark, corpus_dir, output_dir)
    assert list(counts.values())[:-1] == [14, 13, 12, 12, 12, 12]
    sequences = spark.read.parquet(f"{output_dir}/sequences").collect()
    assert {len(row.ids) for row in sequences} == {4096}
    assert sum(len(row.piece_lengths) for row in sequences) == 12
    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.run_pipeline(spark, f"{corpus_dir}/another", output_dir)


def test_main_rejects_example_pseudonym_secret(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert queries.PSEUDONYM_SECRET_CONF in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, [], [])).isEmpty()


def test_corpus_without_language_labels_is_kept_with_warning(spark):
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "some text", None, None, None, None)]
    )
    with pytest.warns(UserWarning, match="no document has a language"):
        assert corpus_pipeline.keep_clear_languages(spark, docs_df, "").count() == 1
