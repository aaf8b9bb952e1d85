"""Read and write folders of Snappy-compressed Parquet files, either write-once or append-only."""

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ordermason.functions.frames import quoted
from ordermason.sources import files


def append(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Append ``df`` to ``folder``. Rows with a null partition value get their own partition.

    ``rebalance=False`` skips the shuffle, which suits data that belongs to one output partition.
    """
    if partition_by and rebalance:
        # Rebalance to write few files per partition while still splitting large partitions.
        df = df.hint("rebalance", *partition_by)
    df.write.parquet(
        folder, mode="append", partitionBy=list(partition_by), compression="snappy"
    )


def write_new_folder(
    df: DataFrame, parent: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> str:
    """Write ``df`` to a new folder under ``parent`` and return its path."""
    folder = files.new_subfolder(parent)
    append(df, folder, partition_by, rebalance)
    if partition_by and not files.glob_paths(df.sparkSession, f"{folder}/*=*", last=1):
        # An empty partitioned write produces no files, so add one for schema inference.
        append(df.limit(0), folder)
    return folder


def read(spark: SparkSession, folders: Sequence[str], schema: StructType) -> DataFrame:
    """Read columns in ``schema`` order, including partition columns; missing columns are null."""
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .selectExpr(*map(quoted, schema.names))
    )


def read_with_schema_evolution(
    spark: SparkSession,
    folder: str,
    expected_schema: StructType,
    find_extras: bool = True,
) -> DataFrame:
    """Read ``folder`` with the ``expected_schema`` columns first, followed by any extra columns.

    Discovering extra columns opens every file an additional time; ``find_extras=False`` skips this.
    Return an empty DataFrame if the folder has not been written to yet.
    """
    if not files.exists(spark, folder):
        return spark.createDataFrame([], expected_schema)
    merged_schema = _merged_schema(spark, folder) if find_extras else []
    extra_fields = [
        field for field in merged_schema if field.name not in expected_schema.names
    ]
    return read(spark, [folder], StructType([*expected_schema, *extra_fields]))


def schema_json(fields: Iterable[StructField]) -> dict:
    """Convert field names and types to a JSON schema. All fields are nullable, as in Parquet."""
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).jsonValue()


def _merged_schema(spark: SparkSession, folder: str) -> StructType:
    try:
        return spark.read.parquet(folder, mergeSchema=True).schema
    except AnalysisException as error:
        # The folder has no data files. Match on the message because there is no dedicated error
        # class when a stream created the folder.
        if "Unable to infer schema" in str(error):
            return StructType()
        raise
