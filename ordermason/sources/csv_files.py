"""Export query results as CSV files with headers."""

from pyspark.sql import DataFrame

from ordermason.sources import files

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV files with headers. ``folder`` must not already exist."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def export_result(df: DataFrame, results_dir: str) -> DataFrame:
    """Write a query result as CSV to a new folder under ``results_dir`` and read it back."""
    folder = files.new_subfolder(results_dir)
    write_csv(df, folder)
    # With a null sentinel that never occurs, empty fields read as null and "" as an empty string.
    reader = df.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\u0000"
    )
    return reader.csv(folder, df.schema)
