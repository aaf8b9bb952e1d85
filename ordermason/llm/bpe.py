"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each word starts as an array of byte token ids. ``aggregate`` applies merges, lowest rank first,
looking up each pair in a literal map. The most frequent words in the corpus are encoded once and
broadcast to all tasks, while rarer words are encoded inline. Texts and tokens are therefore never
shuffled.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    from_json,
    get,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from ordermason.llm.columns import unique_column_name
from ordermason.llm.scale import overridden, stored
from ordermason.llm.shipping import ship_library
from ordermason.llm.texts import text_or_empty
from ordermason.llm.vocabularies import SPLIT_PATTERN

# These limits bound the size of the broadcast lookup table. They do not affect results.
MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_WORD_LENGTH = 32

_WORDS_PER_BUCKET = 3
_PAIR_HASH_FACTOR = 1021
# Above this length, each step merges all occurrences of a pair, so long runs take few steps.
_LONG_WORD_PARTS = 64
_ID_BITS = 24
_NO_RANK = 2**62
# Batch sizes for processing within a task.
_DECODE_BATCH_ROWS = 256
_COUNT_BATCH_BYTES = 32 * 2**20
_MAX_COUNTS_RETURNED = 50_000


class BytePairCodec:
    """Encodes and decodes text using the ``ranks`` of a trained byte-level vocabulary.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. Letter and
    number character classes follow the JVM's Unicode version. By default the ranks are a literal in
    the query plan. With ``inline_ranks=False`` they come from a scalar subquery, which makes
    lookups slower but reduces plan size and therefore driver memory usage.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        inline_ranks: bool = True,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self._ranks = ranks
        self._inline_ranks = inline_ranks
        self._size = max(ranks.values()) + 1
        self._pattern = f"(?U){pattern}"

    def encode(
        self,
        docs: DataFrame,
        text_column: str = "text",
        shared_words: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Add a ``token_ids`` column to ``docs``, replacing any existing column of that name.

        Rows are encoded independently and without truncation; duplicates are preserved and other
        columns may be null. Null or empty text yields no tokens, and empty input yields empty
        output. Rank ties are broken by merging the leftmost pair first. Words can be of any length;
        encoding time is proportional to word length times the number of distinct merges in it.
        """
        # Casting map keys to numbers requires ANSI mode, which is Spark's default.
        with overridden(docs.sparkSession, "spark.sql.ansi.enabled", "true"):
            return self._encode(docs, text_or_empty(text_column), shared_words)

    def decode(self, token_ids: Column) -> Column:
        """Decode ``token_ids`` to bytes. Null input returns null; an unknown id raises an error."""
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        vocab = pa.array(map(id_to_token.get, range(self._size)), pa.binary())

        def decode_slice(id_lists: pa.Array) -> pa.Array:
            ids = id_lists.flatten()
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
            tokens = vocab.take(pc.if_else(in_range, ids, None))
            if tokens.null_count:
                raise ValueError("A token id is not in the vocabulary.")
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens, mask=id_lists.is_null()
            )
            return pc.binary_join(token_lists, b"")

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(decode_slice, _iter_slices(id_lists, _DECODE_BATCH_ROWS)))
            )

        ship_library(SparkSession.active())
        return arrow_udf(decode_batch, "binary")(token_ids)

    def _encode(self, docs: DataFrame, text: Column, limit: int) -> DataFrame:
        ranks_col = unique_column_name(docs, "ranks")
        rank_map = self._rank_map(docs.sparkSession)
        encode_word = self._fold(rank_map if self._inline_ranks else col(ranks_col))
        extra_cols = {} if self._inline_ranks else {ranks_col: rank_map}
        # Counts only select the words to broadcast, so splitting on spaces first is accurate enough.
        exploded_words = explode(self._words(concat(lit(" "), "run"))).alias("word")
        frequent_df = _select_frequent_words(
            _count_text_chunks(docs, text).select(exploded_words, "uses"), limit
        )
        ids = encode_word(col("word")).alias("ids")
        encoded_df = stored(
            frequent_df.withColumns(extra_cols).select("word", "uses", ids)
        )
        lookup_col = unique_column_name(docs, "shared_words")
        num_buckets = encoded_df.count() // _WORDS_PER_BUCKET + 1

        def lookup_or_encode(word: Column) -> Column:
            return coalesce(
                col(lookup_col)[_bucket(word, num_buckets)][word], encode_word(word)
            )

        # Materialize first: Spark reports the full plan, including the ranks, for every query stage.
        lookup_df = stored(_build_bucketed_lookup(encoded_df, num_buckets))
        # Subqueries are not allowed inside a lambda, but Spark inlines one that is referenced once.
        return (
            docs.withColumns({lookup_col: lookup_df.scalar(), **extra_cols})
            .withColumn(
                "token_ids", flatten(transform(self._words(text), lookup_or_encode))
            )
            .drop(lookup_col, ranks_col)
        )

    def _words(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self._pattern), 0)

    def _rank_map(self, spark: SparkSession) -> Column:
        buckets = _MergeTable.buckets(self._ranks, self._size)
        if self._inline_ranks:
            return _large_literal(buckets, "array<map<string, long>>").cast(
                "array<map<int, long>>"
            )
        entries = [list(bucket.items()) for bucket in buckets]
        arrow_table = pa.table(
            {"ranks": pa.array([entries], pa.list_(pa.map_(pa.int32(), pa.int64())))}
        )
        return stored(spark.createDataFrame(arrow_table)).scalar()

    def _fold(self, rank_map: Column) -> Callable[[Column], Column]:
        """Return a function that encodes a non-empty word as token ids using ``rank_map``."""
        byte_ids = _large_literal(
            [self._ranks[bytes([byte])] for byte in range(256)], "array<int>"
        )

        def encode_word(word: Column) -> Column:
            byte_chars = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
            ids = transform(byte_chars, lambda char: byte_ids[F.ascii(char)])
            return _evaluate_once(
                rank_map,
                lambda ranks: _evaluate_once(
                    ids, _MergeTable(ranks, self._size).apply_all
                ),
            )

        return encode_word


def ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 hex digest of ``token_ids`` packed as little-endian uint32 values."""

    def hash_batch(id_lists: pa.Array) -> pa.Array:
        buffers = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
        )

    ship_library(SparkSession.active())
    return arrow_udf(hash_batch, "string")(token_ids)


@dataclass(frozen=True)
class _MergeTable:
    """Maps each pair of token ids to its merge rank, which is also the merged token's id.

    Spark map lookups are linear scans, so ``table`` is an array of small, hash-bucketed maps. There
    is one bucket per id, and within a bucket the left id uniquely identifies the pair. Ranks occupy
    the upper 32 bits of a long, so after adding each pair's position, the minimum is the next merge.
    """

    table: Column
    size: int

    @staticmethod
    def buckets(ranks: Mapping[bytes, int], vocab_size: int) -> list[dict[int, int]]:
        """Build the hash buckets from every split of a token into two vocabulary tokens."""
        buckets = [{} for _ in range(vocab_size)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                left = ranks.get(token[:split_pos])
                right = ranks.get(token[split_pos:])
                if left is not None and right is not None:
                    buckets[(left * _PAIR_HASH_FACTOR + right) % vocab_size][left] = (
                        rank << 32
                    )
        return buckets

    def apply_all(self, ids: Column) -> Column:
        """Apply merges until no mergeable pair remains. A word needs at most one step per byte."""

        def finish_merges(remaining_ids: Column) -> Column:
            return when(_is_long(remaining_ids), remaining_ids).otherwise(
                self._one_by_one(remaining_ids)
            )

        bulk_merged_ids = aggregate(
            ids, self._with_next_merge(ids), self._merge_everywhere
        )["ids"]
        return _evaluate_once(
            when(_is_long(ids), bulk_merged_ids).otherwise(ids), finish_merges
        )

    def _rank(self, left: Column, right: Column) -> Column:
        return self.table[(left * _PAIR_HASH_FACTOR + right) % self.size][
            left.cast("int")
        ]

    def _with_next_merge(self, ids: Column) -> Column:
        def get_merge_priority(left: Column, pos: Column) -> Column:
            return self._rank(left, get(ids, pos + 1)) + pos

        return struct(
            ids.alias("ids"),
            array_min(transform(ids, get_merge_priority)).alias("merge"),
        )

    def _merge_everywhere(self, state: Column, _: Column) -> Column:
        ids, merge = state["ids"], state["merge"]
        merged_id = shiftright(merge, 32).cast("int")
        pos = merge.bitwiseAND(2**32 - 1).cast("int")
        next_state = _evaluate_once(
            _replace_pair(ids, ids[pos], ids[pos + 1], merged_id), self._with_next_merge
        )
        return when(merge.isNotNull() & _is_long(ids), next_state).otherwise(state)

    def _one_by_one(self, ids: Column) -> Column:
        """Merge a short word pair by pair, caching ranks so each merge needs only two lookups.

        Each part packs three fields into a long: the rank of the pair it starts, its original
        position and its token id. An unmergeable sentinel is prepended so that every merge has a
        preceding part.
        """

        def pack_part(token_id: Column, pos: Column) -> Column:
            pos_and_id = shiftleft(pos, _ID_BITS).bitwiseOR(token_id)
            return self._ranked(pos_and_id, token_id, get(ids, pos + 1))

        def unpack_ids(parts: Column) -> Column:
            return transform(
                F.slice(parts, 2, _LONG_WORD_PARTS),
                lambda p: _extract_token_id(p).cast("int"),
            )

        parts = _concat_arrays(
            array(lit(_NO_RANK + self.size)), transform(ids, pack_part)
        )
        return aggregate(ids, parts, self._merge_least, unpack_ids)

    def _merge_least(self, parts: Column, _: Column) -> Column:
        def apply_merge(min_part: Column, prev_index: Column) -> Column:
            merged_id = shiftright(min_part, 32)
            prev_part = parts[prev_index]
            pos_and_id = min_part.bitwiseAND(2**32 - 2**_ID_BITS).bitwiseOR(merged_id)
            updated_parts = array(
                self._ranked(
                    prev_part.bitwiseAND(2**32 - 1),
                    _extract_token_id(prev_part),
                    merged_id,
                ),
                self._ranked(
                    pos_and_id, merged_id, _extract_token_id(get(parts, prev_index + 3))
                ),
            )
            suffix = F.slice(parts, prev_index + 4, _LONG_WORD_PARTS)
            return _concat_arrays(F.slice(parts, 1, prev_index), updated_parts, suffix)

        def merge_if_ranked(min_part: Column) -> Column:
            prev_index = array_position(parts, min_part).cast("int") - 2
            return when(
                min_part < _NO_RANK,
                _evaluate_once(prev_index, partial(apply_merge, min_part)),
            ).otherwise(parts)

        return _evaluate_once(array_min(parts), merge_if_ranked)

    def _ranked(self, pos_and_id: Column, left: Column, right: Column) -> Column:
        return coalesce(self._rank(left, right), lit(_NO_RANK)).bitwiseOR(pos_and_id)


def _is_long(ids: Column) -> Column:
    return F.size(ids) > _LONG_WORD_PARTS


def _extract_token_id(part: Column) -> Column:
    return part.bitwiseAND(2**_ID_BITS - 1)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without ``concat``, which is several times slower inside a lambda."""
    return flatten(array(*arrays))


def _replace_pair(
    ids: Column, left: Column, right: Column, merged_id: Column
) -> Column:
    """Replace each adjacent ``(left, right)`` pair with ``merged_id``, scanning left to right."""

    def serialize(token_ids: Column) -> Column:
        return concat(
            lit(" "), array_join(token_ids.cast("array<string>"), "  "), lit(" ")
        )

    replaced = replace(
        serialize(ids), serialize(array(left, right)), serialize(array(merged_id))
    )
    return split(trim(replaced), "  ").cast("array<int>")


def _count_text_chunks(docs: DataFrame, text: Column) -> DataFrame:
    """Split text at spaces and newlines; return partial counts (``uses``) per chunk (``run``)."""

    def count_chunks(chunks: list[pa.Array]) -> list[pa.RecordBatch]:
        counts = pa.chunked_array(chunks).value_counts()
        return pa.table(counts.flatten(), ["run", "uses"]).to_batches(
            _MAX_COUNTS_RETURNED
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            # Split at newlines too, or the words on either side would form a single rare chunk.
            padded_text = pc.replace_substring(batch[0], "\n", " \n")
            buffer.append(pc.split_pattern(padded_text, " ").flatten())
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= _COUNT_BATCH_BYTES:
                yield from count_chunks(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from count_chunks(buffer)

    ship_library(docs.sparkSession)
    return docs.select(text).mapInArrow(count_partition, "run string, uses long")


def _select_frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Select short words with count >= n, for the smallest n > 1 giving at most ``limit`` words."""
    word_counts_df = stored(
        words_df.filter(octet_length("word") <= MAX_BROADCAST_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter("uses > 1")
    )
    # The unpartitioned window is small: there are fewer than sqrt(2 * total words) distinct counts.
    cumulative_words = expr("sum(count(*)) OVER (ORDER BY uses DESC)").alias("words")
    within_limit_df = (
        word_counts_df.groupBy("uses")
        .agg(cumulative_words)
        .filter(col("words") <= limit)
    )
    min_count = within_limit_df.agg(F.min("uses")).first()[0]
    return word_counts_df.filter(col("uses") >= lit(min_count))


def _build_bucketed_lookup(encoded_df: DataFrame, num_buckets: int) -> DataFrame:
    """Collect the bounded set of encoded words into one row, as an array of hash-bucketed maps."""
    # Put the most frequent words first so that the linear map lookup exits early.
    sorted_words = sort_array(collect_list(struct("uses", "word", "ids")), asc=False)
    word_map = map_from_arrays(sorted_words["word"], sorted_words["ids"]).alias("words")
    non_empty_df = encoded_df.groupBy(
        _bucket(col("word"), num_buckets).alias("id")
    ).agg(word_map)
    all_buckets_df = encoded_df.sparkSession.range(num_buckets).join(
        non_empty_df, "id", "left"
    )
    sorted_buckets = array_sort(
        collect_list(struct("id", "words")),
        lambda a, b: (a["id"] - b["id"]).cast("int"),
    )
    return all_buckets_df.agg(sorted_buckets["words"].alias("buckets"))


def _bucket(word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word), lit(num_buckets))


def _iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    return (
        values.slice(start, slice_size)
        for start in range(0, max(len(values), 1), slice_size)
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and apply ``func``; Spark lambdas lack subexpression elimination."""
    return aggregate(array(), value, lambda acc, _: acc, func)
