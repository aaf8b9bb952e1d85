"""Hash-bucketed tables for data looked up by key, such as streaming state."""

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermason.sources import files, parquet_files
from ordermason.sources.tables import Table

MIN_BUCKETS = 32


class BucketedTable(Table):
    """A table hash-partitioned by its first key column and not registered in the catalog.

    ``read(matching=...)`` requires that column and uses it for partition pruning. To suit the
    cluster size, the bucket count is the session's shuffle partition count at the first write,
    with a minimum of ``MIN_BUCKETS``.
    """

    @cached_property
    def _bucket(self) -> Column:
        spec_path = f"{self.folder}/_buckets.json"
        if not files.exists(self.spark, spec_path):
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_json(
                self.spark, spec_path, {"count": max(num_partitions, MIN_BUCKETS)}
            )
        return pmod(
            xxhash64(self.key[0]), lit(files.read_json(self.spark, spec_path)["count"])
        )

    def _write_folder(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        return super()._write_folder(
            df.withColumn("_bucket", self._bucket), ["_bucket"]
        )

    def _rows(self, state: dict, matching: DataFrame | None = None) -> DataFrame:
        if matching is not None:
            buckets = matching.select(self._bucket).distinct().collect()
            state = {**state, "only_buckets": {bucket for (bucket,) in buckets}}
        return super()._rows(state, matching)

    def _scan(self, state: dict, folders: Sequence[str]) -> DataFrame:
        schema = self._file_schema(state).add("_bucket", "long")
        # Spark's partition discovery supports only one root path per read.
        scans = [parquet_files.read(self.spark, [folder], schema) for folder in folders]
        df = reduce(DataFrame.union, scans)
        if "only_buckets" in state:
            df = df.filter(col("_bucket").isin(state["only_buckets"]))
        return df.drop("_bucket")
