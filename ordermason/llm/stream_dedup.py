"""Exact deduplication with stateful streaming, using only DataFrame functions.

Document files arrive in a source directory. The stream keeps one state row per digest in RocksDB,
with no expiry. It holds the row count, the id to keep, and the anchor: the locator (file path and
row index) of the first text with that digest. Texts are never stored in state. When a row matches
a known digest, both texts are read from their files and compared in full, so a hash collision
cannot drop a document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    explode,
    lit,
    min_by,
    raise_error,
    regexp_replace,
    struct,
    substring_index,
)

from ordermason.llm.columns import column
from ordermason.llm.scale import attach_lookup, broadcast_if_small, settings, stored
from ordermason.llm.texts import sha256, text_or_empty
from ordermason.operators.keys import join_skewed
from ordermason.session import configure, scratch_folder
from ordermason.sources import files, parquet_files
from ordermason.sources.journal import Journal

FILES_PER_BATCH = 10_000

# An executor hosts many state stores, so share one memory budget and disable disk preallocation.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamingDeduplicator:
    """Finds exact duplicate texts in ``source``, a Parquet file or append-only directory.

    Texts of any length are compared byte for byte; null is treated as empty. Among duplicates, the
    row with the largest id is kept. Null ids sort lowest, and exactly one row is kept on a tie,
    such as between identical rows. An empty source produces no decisions. Other columns are
    ignored, regardless of their names.

    State and results are stored in the shared ``folder``. An interrupted run can be retried, and
    later runs process only new files. Source files must not move, as the state references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        id_column: str = "doc_id",
        text_column: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = configure(spark)
        self._source = files.qualify_path(spark, source)
        self._folder = files.qualify_path(spark, folder)
        self._id = id_column
        self._text = text_or_empty(text_column)
        self._digest = digest
        self._schema = spark.read.parquet(self._source).schema
        self._journal = Journal(spark, self._folder)

    def catch_up(self) -> "StreamingDeduplicator":
        """Process all new source files, blocking until done."""
        with settings(self._spark, _STATE_STORE_CONFIG):
            query = (
                self._changes(self._stream())
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self._folder}/checkpoint")
                .foreachBatch(self._record)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each processed row.

        Columns are the id, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        changes = self._recorded("changes", self._changes(self._table()))
        collisions = self._recorded("collisions", self._texts(self._table()))
        rows = changes.filter("locator IS NOT NULL").select("digest", "id", "locator")
        if collisions.isEmpty():
            keys = ["digest"]
            # Both values are non-decreasing, so their maximums give the latest state.
            groups = changes.groupBy(keys).agg(F.max("rows"), F.max("keeper"))
        else:
            keys = ["digest", "variant"]
            rows = rows.join(collisions, "locator", "left").withColumn(
                "variant", array("text")
            )
            groups = rows.groupBy(keys).agg(count("*"), F.max(struct("id", "locator")))
        return join_skewed(
            rows, groups.toDF(*keys, "rows", "keeper"), keys, "inner"
        ).select(
            col("id").alias(self._id),
            col("keeper.id").alias("keep_id"),
            col("rows").alias("group_size"),
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_rows(self) -> DataFrame:
        """Return the source with known duplicates removed, preserving all columns."""
        duplicates = stored(self.decisions().filter("NOT kept").select("locator"))
        df = self._table()
        joined, match_column = attach_lookup(df, _row_locator(df), duplicates)
        return joined.filter(col(match_column).isNull()).drop(match_column)

    def _changes(self, source: DataFrame) -> DataFrame:
        """Union the incoming rows, which have a ``locator``, with the updated state per digest."""
        incoming = source.select(
            self._digest(self._text).alias("digest"),
            column(self._id).alias("id"),
            _row_locator(source).alias("locator"),
        )
        # In a stream this is the micro-batch timestamp, so an anchor never changes once set.
        timestamped = incoming.withColumn("seen_at", current_timestamp())
        state = timestamped.groupBy("digest").agg(
            count("*").alias("rows"),
            F.max(struct("id", "locator")).alias("keeper"),
            min_by("locator", struct("seen_at", "locator")).alias("anchor"),
        )
        return state.unionByName(incoming, allowMissingColumns=True)

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        latest = self._journal.latest()
        if latest.get("batch", -1) >= batch_id:
            # This batch was journaled just before an interruption. Run it only to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        changes_dir = parquet_files.write_new_folder(
            batch_df, f"{self._folder}/changes"
        )
        collisions = self._differing_from_anchor(self._spark.read.parquet(changes_dir))
        collisions_dir = parquet_files.write_new_folder(
            collisions, f"{self._folder}/collisions"
        )
        self._journal.add(
            latest,
            {"batch": batch_id, "changes": changes_dir, "collisions": collisions_dir},
        )

    def _differing_from_anchor(self, changes: DataFrame) -> DataFrame:
        """Return the locator and text of incoming rows with a known digest but different text."""
        matches = stored(
            changes.select("digest", "locator")
            .join(changes.filter("rows > 1").select("digest", "anchor"), "digest")
            .filter("locator != anchor")
            .select("locator", "anchor")
        )
        locators = matches.select(explode(array("locator", "anchor")).alias("locator"))
        # Safe to collect: one path per file, and Spark already holds the file list on the driver.
        paths = locators.select(substring_index("locator", "#", 1)).distinct().collect()
        df = self._table()
        texts = self._texts(
            df.filter(_source_file_path(df).isin([path for (path,) in paths]))
        )
        matches = broadcast_if_small(matches)
        anchors = texts.toDF("anchor", "anchor_text").join(
            matches, "anchor", "left_semi"
        )
        missing_file_error = raise_error(
            concat(lit("A source file has gone: "), "anchor")
        )
        return (
            texts.join(matches, "locator")
            .join(anchors, "anchor", "left")
            .filter(col("text") != coalesce("anchor_text", missing_file_error))
            .select("locator", "text")
        )

    def _recorded(self, dataset: str, template: DataFrame) -> DataFrame:
        entry_numbers = range(1, self._journal.latest().get("number", 0) + 1)
        paths = [self._journal.entry(number)[dataset] for number in entry_numbers]
        return (
            parquet_files.read(self._spark, paths, template.schema)
            if paths
            else template.limit(0)
        )

    def _texts(self, df: DataFrame) -> DataFrame:
        return df.select(_row_locator(df).alias("locator"), self._text.alias("text"))

    def _table(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._source)

    def _stream(self) -> DataFrame:
        path = self._source
        if files.is_file(self._spark, path):
            # The streaming file source only accepts a single file as a glob pattern.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        return (
            self._spark.readStream.schema(self._schema)
            .options(maxFilesPerTrigger=FILES_PER_BATCH, maxFileAge=files.ANY_AGE)
            .parquet(path)
        )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` with a new :class:`StreamingDeduplicator`; kept rows are unchanged.

    The stream needs a file source, so ``docs`` is first written to scratch storage unless it is
    a direct read of a Parquet directory.
    """
    spark = docs.sparkSession
    source = _find_parquet_source_dir(docs) or parquet_files.write_new_folder(
        docs, scratch_folder(spark)
    )
    dedup = StreamingDeduplicator(
        spark, source, scratch_folder(spark), id_column, text_column
    )
    return dedup.catch_up().kept_rows()


def _find_parquet_source_dir(docs: DataFrame) -> str | None:
    """Return the source directory if ``docs`` is a direct Parquet read of it, otherwise None."""
    folders = {
        path.rpartition("/")[0]
        for path in docs.inputFiles()
        if path.endswith(".parquet")
    }
    if len(folders) != 1 or not files.exists(
        docs.sparkSession, folder := folders.pop()
    ):
        return None
    # Spark treats two reads as equivalent only if their path strings match exactly.
    path_variants = {
        folder.replace("file://", scheme, 1) for scheme in ("file://", "file:", "")
    }
    reads = (
        docs.sparkSession.read.schema(docs.schema).parquet(path)
        for path in path_variants
    )
    return folder if any(map(docs.sameSemantics, reads)) else None


def _source_file_path(df: DataFrame) -> Column:
    """Return the normalized source file path of each row.

    Streaming and batch reads differ in the number of slashes after the scheme.
    """
    return regexp_replace(df.metadataColumn("_metadata")["file_path"], ":/+", ":/")


def _row_locator(df: DataFrame) -> Column:
    return concat_ws(
        "#", _source_file_path(df), df.metadataColumn("_metadata")["row_index"]
    )
