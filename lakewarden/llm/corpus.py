"""Read a corpus, stored as a directory of `NAME.parquet` tables, and publish derived tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakewarden.sources import files

# Tables up to this size are repartitioned across all cores if they have fewer files than cores.
_REPARTITION_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables. Columns beyond the documented ones are passed through."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._spread("documents", "doc_id")

    def pages(self) -> DataFrame:
        """Read the raw web pages: `page_id`, `url` and `html`."""
        return self._spread("pages", "page_id")

    def labels(self) -> DataFrame:
        """Read the quality labels for a subset of documents: `doc_id` and `quality` (0 or 1)."""
        return self.spark.read.parquet(self._path("labels"))

    def benchmark(self) -> DataFrame:
        """Read the benchmark items, which must be excluded from training: `item_id` and `text`."""
        return self.spark.read.parquet(self._path("benchmark"))

    def embeddings(self) -> DataFrame:
        """Read the embeddings: `vec_id`, `embedding` and a class `label`."""
        return self.spark.read.parquet(self._path("embeddings"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, name: str, partition_key: str) -> DataFrame:
        """Read a table, repartitioning it if it is small and has fewer files than there are cores.

        Processing text costs far more than reading it, and each row group maps to a single task.
        """
        df = self.spark.read.parquet(self._path(name))
        parallelism = self.spark.sparkContext.defaultParallelism
        has_few_files = len(df.inputFiles()) < parallelism
        if (
            has_few_files
            and files.size(self.spark, self._path(name)) <= _REPARTITION_BYTES
        ):
            return df.repartition(parallelism, partition_key)
        return df


def publish_table(df: DataFrame, output_dir: str, name: str) -> None:
    """Write `df` as Parquet to a staging directory, then move it to `output_dir/name`.

    The target must not already exist. A failed write leaves no partial output.
    """
    spark = df.sparkSession
    staging_dir = files.ManagedFolder(spark, f"{output_dir}/_pending")
    try:
        df.write.parquet(f"{staging_dir.path}/{name}")
        files.publish_file(spark, f"{staging_dir.path}/{name}", f"{output_dir}/{name}")
    finally:
        staging_dir.remove()
