"""Tables hash-bucketed by key, so that lookups read only the relevant buckets."""

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tabwright.functions.frames import column
from tabwright.sources import files

_LAYOUT = "_LAYOUT"


def hash_bucket_expr(key: str, n_buckets: int) -> Column:
    """Return a key's bucket ID. With power-of-two counts, IDs map to a smaller count by modulo."""
    return pmod(xxhash64(column(key)), lit(n_buckets))


@dataclass(frozen=True)
class BucketedTable:
    """A table with a power-of-two number of buckets, each stored as a partition directory."""

    spark: SparkSession
    path: str
    n_buckets: int
    schema: StructType

    @classmethod
    def write(cls, df: DataFrame, key: str, path: str, n_rows: int) -> Self:
        """Write about ``n_rows`` rows. Bucket count and size both scale with ``sqrt(n_rows)``."""
        n_buckets = 2 ** max(math.isqrt(n_rows).bit_length() - 4, 0)
        bucketed_df = df.withColumn(
            "_bucket", hash_bucket_expr(key, n_buckets)
        ).repartition("_bucket")
        bucketed_df.write.partitionBy("_bucket").parquet(path)
        files.write_text(
            df.sparkSession, f"{path}/{_LAYOUT}", f"{n_buckets} {df.schema.toDDL()}"
        )
        return cls.open(df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table without listing or scanning its data files."""
        n_buckets, schema_ddl = files.read_text(spark, f"{path}/{_LAYOUT}").split(
            " ", 1
        )
        return cls(spark, path, int(n_buckets), StructType.fromDDL(schema_ddl))

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only ``buckets``. IDs may come from a larger power-of-two count."""
        paths = [self.path]
        bucket_ids = (
            range(self.n_buckets)
            if buckets is None
            else {n % self.n_buckets for n in buckets}
        )
        if len(bucket_ids) < self.n_buckets:
            bucket_dirs = (
                f"{self.path}/_bucket={bucket_id}" for bucket_id in bucket_ids
            )
            paths = [
                bucket_dir
                for bucket_dir in bucket_dirs
                if files.exists(self.spark, bucket_dir)
            ]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(*map(files.escape_glob, paths))
        return df.drop("_bucket")
