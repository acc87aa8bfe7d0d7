"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All but
the last return the retained rows with the input schema. Each stage's output is checkpointed as
Parquet in the shared checkpoint directory and read back, so losing an executor only recomputes the
current stage. All stages process texts of any length without truncation and accept empty input.

When run as a job, it persists each stage's output and the padded sequences, and is resumable:

    spark-submit --conf spark.lakewarden.pseudonym.secret=KEY corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse
import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from lakewarden.llm import decontamination, language, packing, pseudonyms, simhash
from lakewarden.llm.corpus import Corpus, publish_table
from lakewarden.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    TOKENIZER_FILE,
    fit_language_model,
    get_pseudonym_key,
)
from lakewarden.llm.tokens import read_tokenizer
from lakewarden.sources import files
from lakewarden.sources.scratch import create_scratch_folder


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The language model is trained on the documents' `lang` column. If there are no labels to train
    on, nothing can be classified, so all documents are kept and a warning is emitted.
    """
    model = fit_language_model(docs)
    if not model.languages:
        warnings.warn(
            "no document has a language to learn from; none is dropped", stacklevel=2
        )
        return docs
    return language.drop_unidentified(docs, model)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping a single row with the smallest id in each cluster.

    Uses SimHash on 4-word shingles with a maximum Hamming distance of 4. Null and empty texts form
    one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that overlap a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII, preserving all rows, text lengths and nulls."""
    return pseudonyms.pseudonymize(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token `ids` into pieces and assign them positions in 1,024-token sequences.

    A null or empty text yields a single end token. `packing.build_padded_sequences` concatenates
    the pieces.
    """
    pieces = packing.tokenize_and_split(docs, read_tokenizer(TOKENIZER_FILE))
    return packing.pack_pieces(pieces).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed pieces.

    Each stage's scratch table is deleted once the next one is written, so at most two exist at a
    time and no text from before pseudonymization remains in them after the run.
    """
    docs = Corpus(spark, sf_dir).documents()
    previous_scratch = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        scratch = create_scratch_folder(spark)
        stage_df.write.parquet(f"{scratch.path}/{name}")
        if previous_scratch:
            previous_scratch.remove()
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch.path}/{name}")
        previous_scratch = scratch
    return docs


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, int]:
    """Write each stage's output, then the padded `sequences`, to `folder` and return row counts.

    Tables are published only when complete and existing ones are skipped, so an interrupted run
    resumes at the unfinished stage. Raises `ValueError` if `folder` was initialized from a
    different corpus path.
    """
    corpus_path = files.qualify_path(spark, sf_dir)
    marker_path = f"{folder}/_corpus"
    if (recorded_path := files.read_text(spark, marker_path, default="")) not in (
        "",
        corpus_path,
    ):
        raise ValueError(f"{folder} holds the results of {recorded_path}")
    files.write_text(spark, marker_path, corpus_path)

    docs = Corpus(spark, sf_dir).documents()
    counts = {"documents": docs.count()}
    for name, stage in [*STAGES, ("sequences", _build_sequences)]:
        if not files.exists(spark, f"{folder}/{name}"):
            publish_table(stage(spark, docs, sf_dir), folder, name)
        docs = spark.read.parquet(f"{folder}/{name}")
        counts[name] = docs.count()
    return counts


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a Spark job. Requires a user-supplied pseudonymization key."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; give it again to resume"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("lakewarden corpus pipeline")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        parser.error(f"set {PSEUDONYM_SECRET_CONF} to a key of your own")
    for name, row_count in run_pipeline(spark, args.corpus, args.output).items():
        print(f"{name:<16}{row_count:>16,} rows")


def _build_sequences(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    return packing.build_padded_sequences(pieces)


if __name__ == "__main__":
    main()
