"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated and repeated until its target is met, and the
resulting word stream is split into fixed-size blocks. The mix is a sequence of slots, one per block.
Slot i maps to the golden-ratio point i / phi modulo 1, which selects a source through the cumulative
weights. A source's n-th slot then receives its n-th block. Every contiguous range of the mix thus
closely matches the target proportions, which random sampling achieves only in expectation.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermason.llm.columns import column, div, unique_column_name
from ordermason.llm.scale import broadcast_if_small, stored, add_cumulative_offsets
from ordermason.llm.texts import text_or_empty, word_count

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# Each source's documents and slots are split into 2**12 chunks for ranking.
_CHUNK_BITS = 12


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight in ``weights``, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` to sources round-robin, in ``source_rank`` order."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


@dataclass(frozen=True)
class SourceMixer:
    """Mixes documents so that each source contributes its target share of words.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank`` (zero-based, in
    code point order, nulls last); a null or non-positive weight excludes the source.
    The total word budget is ``budget`` times the corpus size. Each source is capped at
    ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.

    A null source is treated as a separate source. Null or empty texts have size 0 and are never
    sampled; long texts span as many blocks as needed. Ids may be null or duplicated, and every
    duplicate row counts. The order is deterministic for a given input and ``seed``, except that
    rows with the same id, source and text are interchangeable. Empty input yields empty output.
    Other columns do not affect the mix, regardless of their names.
    """

    weight: Column
    budget: float = 1.0
    max_epochs: float = 3.0
    block_words: int = 2048
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def __post_init__(self):
        if min(self.budget, self.max_epochs, self.block_words) <= 0:
            raise ValueError(
                "The budget, the epochs and the block size must be positive."
            )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the mix as one row per document segment in a block.

        A segment has ``words`` words, starts at ``first_word`` in the document and at ``place`` in
        the block for ``slot``. Indices are zero-based. Only a source's last block can be partial.
        """
        return self._pieces(*self._lay_out(docs)).select(
            "slot", "place", self._id(), "source", "epoch", "first_word", "words"
        )

    def usage(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``."""
        doc_offsets, sources = self._lay_out(docs)
        sampled_words = (
            self._pieces(doc_offsets, sources)
            .groupBy("row")
            .agg(F.sum("words").alias("taken"))
        )
        return (
            doc_offsets.join(sampled_words, "row", "left")
            .fillna({"taken": 0})
            .select(self._id(), "size", "source_size", "target", "taken", "source")
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` unchanged, in mix order, once for each time they are sampled.

        A document that crosses its source's target is included if at least half of it fits.
        """
        samples = (
            self._pieces(*self._lay_out(docs))
            .groupBy("row", "epoch", "identity", "size")
            .agg(
                F.sum("words").alias("words"),
                F.min(struct("slot", "place")).alias("position"),
            )
            .filter("2 * words >= size")
        )
        join_key = unique_column_name(docs, "identity")
        sort_key = unique_column_name(docs, "position")
        return (
            docs.withColumn(join_key, self._identity())
            .dropDuplicates([join_key])
            .join(
                samples.select("identity", "position").toDF(join_key, sort_key),
                join_key,
            )
            .orderBy(sort_key)
            .drop(join_key, sort_key)
        )

    def _lay_out(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's word ``offset`` in its shuffled source, and the source targets."""
        doc_sizes = stored(
            docs.select(
                monotonically_increasing_id().alias("row"),
                self._identity().alias("identity"),
                column(self.source_column).cast("string").alias("source"),
                word_count(text_or_empty(self.text_column)).alias("size"),
            )
        )
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = stored(self._targets(source_sizes))
        source_lookup = broadcast_if_small(sources).withColumnRenamed("source", "name")
        shuffled_df = doc_sizes.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        ).withColumn("draw", xxhash64(lit(self.seed), "identity"))
        chunk = shiftright("draw", 64 - _CHUNK_BITS)
        sort_keys = ["draw", "identity", "row"]
        doc_offsets = add_cumulative_offsets(
            shuffled_df, "source_rank", chunk, sort_keys, col("size"), "offset"
        )
        return stored(doc_offsets), sources

    def _targets(self, source_sizes: DataFrame) -> DataFrame:
        """Compute each source's ``target``, integer word ``quota`` and range of schedule points.

        The unpartitioned windows only see one row per source. Allocation uses water-filling: in order
        of exhaustion, each source gives a candidate words-per-weight level, and the highest is used.
        """
        global_window = Window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        by_name = Window.orderBy(col("source").asc_nulls_last())
        by_exhaustion = Window.orderBy(try_divide("supply", "weight"), "source_rank")

        def sum_preceding(name: str, window: Window) -> Column:
            return F.sum(name).over(window) - col(name)

        words_left = self.budget * F.sum("source_size").over(
            global_window
        ) - sum_preceding("supply", by_exhaustion)
        weight_left = F.sum("weight").over(global_window) - sum_preceding(
            "weight", by_exhaustion
        )
        capacity = when(
            col("weight") > 0, self.max_epochs * col("source_size")
        ).otherwise(0.0)
        return (
            source_sizes.withColumn("source_rank", row_number().over(by_name) - 1)
            .withColumn("weight", greatest(self.weight.cast("double"), lit(0.0)))
            .withColumn("supply", capacity)
            .withColumn("offer", try_divide(words_left, weight_left))
            .withColumn("level", F.max("offer").over(global_window))
            .withColumn("target", least("supply", col("level") * col("weight")))
            .withColumn("quota", least(F.round("target").cast("long"), floor("supply")))
            .withColumn("points", ceil(col("quota") / self.block_words))
            .withColumn("first_point", sum_preceding("points", by_name))
            .drop("weight", "supply", "offer", "level")
        )

    def _pieces(self, doc_offsets: DataFrame, sources: DataFrame) -> DataFrame:
        """Split each sampled document at block boundaries and assign each block to its slot."""
        start = col("start")
        end = col("end")
        block_size = self.block_words
        epochs = sequence(lit(0), lit(math.ceil(self.max_epochs) - 1))
        segment_start = greatest(start, col("block") * block_size)
        return (
            doc_offsets.withColumn("epoch", explode(epochs))
            .withColumn("start", col("epoch") * col("source_size") + col("offset"))
            .withColumn("end", least(start + col("size"), "quota"))
            .filter(start < end)
            .withColumn(
                "block",
                explode(sequence(div(start, block_size), div(end - 1, block_size))),
            )
            .withColumn("place", segment_start % block_size)
            .withColumn("first_word", segment_start - start)
            .withColumn(
                "words", least(end, (col("block") + 1) * block_size) - segment_start
            )
            .join(_build_schedule(sources), ["source_rank", "block"])
        )

    def _identity(self) -> Column:
        content_hash = xxhash64(
            column(self.source_column), text_or_empty(self.text_column)
        )
        return struct(column(self.id_column).alias("id"), content_hash.alias("content"))

    def _id(self) -> Column:
        return col("identity.id").alias(self.id_column)


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Map each ``slot`` to a source and a ``block`` within that source.

    The points are a permutation of the slot indices, so every source gets exactly as many slots
    as it has blocks, no matter how small it is.
    """
    n_slots = sources.agg(F.sum("points")).first()[0] or 0
    chunk_size = (n_slots >> _CHUNK_BITS) + 1
    point = (
        col("slot").cast("decimal(19, 0)") * golden_stride(n_slots) % max(n_slots, 1)
    )
    slots = (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn("point", point.cast("long"))
    )
    first_point = col("first_point")
    last_point = col("first_point") + col("points") - 1
    source_ranges = sources.filter("points > 0").withColumn(
        "cell",
        explode(sequence(div(first_point, chunk_size), div(last_point, chunk_size))),
    )
    assignments = (
        slots.withColumn("cell", div(col("point"), chunk_size))
        .join(source_ranges, "cell")
        .filter(col("point").between(first_point, last_point))
        .select("slot", "source_rank")
    )
    return add_cumulative_offsets(
        assignments,
        "source_rank",
        div(col("slot"), chunk_size),
        ["slot"],
        lit(1),
        "block",
    )


def golden_stride(n_slots: int) -> int:
    """Return the most uniform stride near ``n_slots`` / phi that is coprime with ``n_slots``.

    Smaller terms in the continued fraction of stride / n_slots give more evenly spaced points.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal - 64, 1), ideal + 65), key=lambda stride: abs(stride - ideal)
    )
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_partial_quotients,
    )
