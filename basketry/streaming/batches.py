"""Tables in plain Parquet that micro-batches add to.

Each micro-batch writes its own partition, and only its own changes. A batch replayed after a restart overwrites
that partition, so it changes nothing. Counts are kept as one part per batch and added up on reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = 1) -> DataFrame:
    """Rows arriving as Parquet files in ``folder``. With ``files_per_batch`` None, a micro-batch takes all files that
    have arrived since the last one, so the number of batches doesn't depend on the size of the files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class AppendLog:
    """A table appended to in tagged parts (one folder per tag, overwritten on replay)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, part: DataFrame, tag: str | int) -> None:
        part.write.mode("overwrite").parquet(f"{self.path}/part={tag}")

    def read_part(self, tag: str | int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/part={tag}")

    def read(self) -> DataFrame:
        try:
            df = self.spark.read.schema(self.schema).parquet(self.path)
            return df.select(*[f.name for f in self.schema.fields])
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise

    def read_before(self, tag: int) -> DataFrame:
        """Parts with an integer tag smaller than ``tag`` (earlier micro-batches)."""
        schema = T.StructType([*self.schema.fields, T.StructField("part", T.LongType())])
        try:
            df = self.spark.read.schema(schema).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], self.schema)
            raise
        return df.where(F.col("part") < F.lit(tag)).select(*[f.name for f in self.schema.fields])

    def totals(self, keys: Sequence[str]) -> DataFrame:
        """The other columns added up over all parts, per ``keys``; rows whose sums are all zero are gone."""
        values = [f.name for f in self.schema.fields if f.name not in keys]
        sums = self.read().groupBy(*keys).agg(*[F.sum(v).cast(self.schema[v].dataType).alias(v) for v in values])
        return sums.where(F.greatest(F.lit(0), *[F.abs(v) for v in values]) > 0)
