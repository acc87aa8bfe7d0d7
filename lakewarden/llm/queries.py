"""Queries that apply each operator to a full corpus, as functions of `(spark, data_dir)`."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, posexplode, size

from lakewarden.llm import (
    decontamination,
    interpolation,
    language,
    neighbours,
    packing,
    pseudonyms,
    quality,
    sharding,
    simhash,
    warc,
    whitening,
)
from lakewarden.llm.corpus import Corpus
from lakewarden.llm.expressions import assign_fold
from lakewarden.llm.tokens import read_tokenizer
from lakewarden.llm.vectors import QuantizationGrid
from lakewarden.sources.scratch import create_scratch_folder

NUM_SHARDS = 256
TOKENIZER_FILE = "byte_bpe_50k.json"
WHITENED_COMPONENTS = 8
WHITENING_GRID = QuantizationGrid(1024, offset=100_000)
NUM_NEIGHBOURS = 20

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.lakewarden.pseudonym.secret"
_EXAMPLE_KEY = "an example key that protects nothing"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the session config, or an insecure example key meant only for testing."""
    if not (key := spark.conf.get(PSEUDONYM_SECRET_CONF, None)):
        warnings.warn(
            f"without {PSEUDONYM_SECRET_CONF}, anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return (key or _EXAMPLE_KEY).encode()


def fit_language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit a language identification model on the labelled documents, holding out one third."""
    return language.fit_languages(docs.filter(assign_fold("doc_id", 3) != 1))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, `kept` flag and the rule that rejected it, if any."""
    corpus = Corpus(spark, data_dir)
    return quality.classify_quality(corpus.documents(), corpus.labels()).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rejected_by",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the third reserved for evaluation."""
    docs = Corpus(spark, data_dir).documents()
    return language.identify_languages(docs, fit_language_model(docs)).select(
        "doc_id",
        (assign_fold("doc_id", 3) == 1).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 256 shards and read back each one's slot, shard and checksum."""
    docs = Corpus(spark, data_dir).documents()
    output_dir = f"{create_scratch_folder(spark).path}/shards"
    sharded_df = sharding.write_shards(
        docs, output_dir, "doc_id", sharding.generate_shard_names(NUM_SHARDS)
    )
    return sharded_df.selectExpr(
        "doc_id", "slot", "shard", "crc32(binary(text)) AS text_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = packing.tokenize_and_split(
        Corpus(spark, data_dir).documents(), read_tokenizer(TOKENIZER_FILE)
    )
    return packing.pack_pieces(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(Corpus(spark, data_dir).documents())
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in a scratch directory and read back each page's record."""
    output_dir = create_scratch_folder(spark).path
    warc.write_archive(Corpus(spark, data_dir).pages(), output_dir)
    return warc.read_archive(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model fit on 80% of the corpus."""
    docs = Corpus(spark, data_dir).documents()
    return interpolation.score_documents(
        docs, is_training=assign_fold("doc_id", 5) != 1
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and return the text, replacement count and spans."""
    pseudonymized = pseudonyms.pseudonymize_column(
        "text", get_pseudonym_key(spark)
    ).alias("rewritten")
    texts = Corpus(spark, data_dir).documents().select("doc_id", pseudonymized)
    return texts.select("doc_id", "rewritten.*").withColumn("n_replaced", size("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two substituted words."""
    corpus = Corpus(spark, data_dir)
    return decontamination.flag_contaminated(corpus.documents(), corpus.benchmark())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate per vector and leading component, with fit metrics.

    `deviation` is null if it overflows a long; `exact_deviation` always holds the full value.
    """
    embeddings = Corpus(spark, data_dir).embeddings().select("vec_id", "embedding")
    model = whitening.fit_whitening(embeddings, WHITENED_COMPONENTS, WHITENING_GRID)
    coordinates = whitening.whiten(embeddings, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(model.explained).cast("array<double>")[col("place")].alias("explained"),
        lit(whitening.identity_error(embeddings, model)).alias("identity_error"),
        col("deviation").alias("exact_deviation"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th vector."""
    embeddings = Corpus(spark, data_dir).embeddings()
    index = neighbours.build_index(embeddings)
    return neighbours.search(
        index, embeddings.filter(col("vec_id") % 20 == 0), NUM_NEIGHBOURS
    )
