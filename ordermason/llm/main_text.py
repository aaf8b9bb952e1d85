"""Extract the main text of web pages, using a suffix array to detect per-host boilerplate.

Markup, and any content it marks as boilerplate, is stripped first. The remaining words of a host's
pages are then concatenated, and a suffix array finds the long n-grams ("runs") shared across pages.
Blocks mostly covered by shared n-grams are dropped as boilerplate. Unique content is kept.

Each suffix array covers one size-bounded shard, so no task has to load an entire host. N-gram counts
are aggregated across all shards before anything is removed, so sharding never affects the output.

To limit disk usage, each shard is stored and shuffled as one compressed value. The n-gram hashes,
which are larger than the text, are aggregated in several passes that each free their shuffle files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    monotonically_increasing_id,
    posexplode,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from ordermason.functions.frames import union_all
from ordermason.llm.columns import column
from ordermason.llm.html_blocks import Block, extract_content_blocks
from ordermason.llm.scale import attach_lookup, settings, stored
from ordermason.llm.suffix_array import ngram_document_frequencies
from ordermason.llm.texts import (
    combine_word_hashes,
    apply_text_udf,
    sha256,
    text_or_empty,
    window_hashes,
)
from ordermason.llm.urls import extract_host

_PARSED_SCHEMA = (
    "blocks array<struct<text: string, place: long>>, is_article boolean, bytes long"
)
_SHARD_SCHEMA = (
    "shard long, bytes long, digests array<binary>, content binary, holders binary"
)
_SLOT_SCHEMA = "slot long, runs array<long>, pages array<long>, shard long"
_COUNTS_SCHEMA = "shard long, runs array<long>, pages array<long>"
# N-grams are hash-partitioned into slots, each sized for this many bytes of input text.
_SLOT_BYTES = 8 * 2**20
_PASSES = 3
# Each shard is one large value, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}
# Odd multipliers for hash mixing, and masks that select the lowest 0 to 8 bytes of an integer.
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

Batches = Iterator[pa.RecordBatch]


class _PageHashes(NamedTuple):
    """A page's token hashes, n-gram hashes and per-block token counts."""

    tokens: np.ndarray
    runs: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts article text, removing menus, notices, ads, forms, scripts and reader comments.

    An n-gram of ``run_tokens`` tokens is boilerplate once it appears on ``elsewhere`` pages of the
    same host, regardless of host size. Articles quote each other, so inside a declared article the
    threshold is ``in_article`` pages. A page of mostly repeated content is a near-duplicate: it keeps
    its text, except what appears on twice as many pages. Identical pages count once, regardless of URL.
    """

    run_tokens: int = 8
    elsewhere: int = 2
    in_article: int = 5
    shard_pages: int = 256
    shard_bytes: int = 8 * 2**20
    id_column: str = "page_id"
    url_column: str = "url"
    html_column: str = "html"

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return the id, URL, main ``text`` and ``n_chars`` for each row of ``pages``.

        Character references are decoded, Unicode whitespace is collapsed, and blocks are joined
        with a single space in page order. Pages are parsed in full, and malformed HTML is tolerated.
        Null or empty HTML yields empty text. Pages without a host are cleaned using markup only.
        Ids may be null or duplicated, and duplicate rows are preserved. Empty input yields empty
        output. All other columns are dropped, regardless of their names.
        """
        url = column(self.url_column).cast("string")
        parsed_df = (
            pages.select(
                column(self.id_column).alias("id"),
                url.alias("url"),
                when(extract_host(url) != "", xxhash64(extract_host(url))).alias(
                    "host"
                ),
                apply_text_udf(
                    _parse, _PARSED_SCHEMA, text_or_empty(self.html_column)
                ).alias("page"),
            )
            .sortWithinPartitions("host")
            .withColumn("row", monotonically_increasing_id())
            .withColumn("digest", unhex(sha256(to_json(struct("host", "page")))))
        )
        with settings(pages.sparkSession, _SMALL_ROW_GROUPS):
            shards = stored(parsed_df.mapInArrow(self._packed_shards, _SHARD_SCHEMA))
        output_schema = StructType(
            [*parsed_df.select("id", "url").schema, StructField("text", StringType())]
        )

        def remove_boilerplate(
            serialized: pa.Table, ngram_counts: pa.Table
        ) -> pa.Table:
            shard = _deserialize_table(serialized["content"][0].as_py())
            return shard.select(["id", "url"]).append_column(
                "text", self._texts(shard, ngram_counts)
            )

        return (
            shards.select("shard", "content")
            .groupBy("shard")
            .cogroup(self._repeats(shards).groupBy("shard"))
            .applyInArrow(remove_boilerplate, output_schema)
            .withColumn("n_chars", length("text").cast("long"))
            .toDF(self.id_column, self.url_column, "text", "n_chars")
        )

    def _sharded(self, batches: Batches) -> Iterator[pa.Table]:
        """Group consecutive pages into shards bounded by page count and byte size."""
        buffered, n_pages, n_bytes = [], 0, 0
        for batch in batches:
            start = 0
            for i, page_bytes in enumerate(batch["page"].field("bytes").to_pylist()):
                if n_pages and (
                    n_pages >= self.shard_pages
                    or n_bytes + page_bytes > self.shard_bytes
                ):
                    yield pa.Table.from_batches([*buffered, batch[start:i]])
                    buffered, start, n_pages, n_bytes = [], i, 0, 0
                n_pages = n_pages + 1
                n_bytes = n_bytes + page_bytes
            buffered.append(batch[start:])
        if n_pages:
            yield pa.Table.from_batches(buffered)

    def _packed_shards(self, batches: Batches) -> Batches:
        """Serialize each shard into one row, using its first ``row`` value as the shard id."""
        for shard in self._sharded(batches):
            record = {
                "shard": shard["row"][0].as_py(),
                "bytes": pc.sum(pc.struct_field(shard["page"], "bytes")).as_py(),
                "digests": shard["digest"].to_pylist(),
                "content": _serialize_table(shard.drop_columns("digest")),
                "holders": _serialize_table(pa.table({"pages": self._counts(shard)})),
            }
            yield pa.RecordBatch.from_pylist([record])

    def _repeats(self, shards: DataFrame) -> DataFrame:
        """Return each shard's repeated n-grams (``runs``) and host-wide page counts (``pages``)."""
        n_slots = max(
            int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")) * _PASSES,
            (shards.agg(F.sum("bytes")).first()[0] or 0) // _SLOT_BYTES,
        )

        def emit_partial_counts(pass_index: int, batches: Batches) -> Batches:
            for shard in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                ngrams, doc_freqs = self._counts_without_copies(shard)
                selected = np.flatnonzero(ngrams % n_slots % _PASSES == pass_index)
                counts = _group_counts_by_key(
                    "slot",
                    ngrams[selected] % n_slots,
                    ngrams[selected],
                    doc_freqs[selected],
                )
                yield counts.append_column(
                    "shard", pa.array(np.full(len(counts), shard["shard"]))
                )

        shards, duplicates_column = attach_lookup(
            shards, col("shard"), stored(_find_duplicate_pages(shards))
        )
        shards = shards.select(
            "shard",
            "content",
            "holders",
            col(duplicates_column)["rows"].alias("copies"),
        )
        passes = [
            shards.mapInArrow(partial(emit_partial_counts, i), _SLOT_SCHEMA)
            for i in range(_PASSES)
        ]
        return union_all(
            stored(
                counts.groupBy("slot").applyInArrow(_sum_ngram_counts, _COUNTS_SCHEMA)
            )
            for counts in passes
        )

    def _counts(self, shard: pa.Table) -> np.ndarray:
        """Return the document frequency of each distinct n-gram in a shard, ordered by hash."""
        pages = self._hashed(shard).values()
        if not pages:
            return np.empty(0, np.int64)
        freqs_by_page = ngram_document_frequencies(
            [page.tokens & (2**63 - 1) for page in pages], self.run_tokens
        )
        doc_freqs = [
            counts[: len(page.runs)] for counts, page in zip(freqs_by_page, pages)
        ]
        ngrams = np.concatenate([page.runs for page in pages])
        order = np.argsort(ngrams)
        return np.concatenate(doc_freqs)[order[_first_occurrence_mask(ngrams[order])]]

    def _counts_without_copies(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        """Return a serialized shard's n-grams and document frequencies, excluding duplicate pages."""
        pages = self._hashed(_deserialize_table(shard["content"]))
        if not pages:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        ngrams = np.sort(np.concatenate([page.runs for page in pages.values()]))
        ngrams = ngrams[_first_occurrence_mask(ngrams)]
        doc_freqs = _deserialize_table(shard["holders"])["pages"].to_numpy().copy()
        for row_id in pages.keys() & (shard["copies"] or ()):
            # NumPy decrements a repeated index only once, which matches counting each page once.
            doc_freqs[np.searchsorted(ngrams, pages[row_id].runs)] -= 1
        return ngrams, doc_freqs

    def _texts(self, shard: pa.Table, ngram_counts: pa.Table) -> pa.Array:
        repeated_ngrams, first_indices = np.unique(
            _flatten_to_numpy(ngram_counts["runs"]), return_index=True
        )
        totals = _flatten_to_numpy(ngram_counts["pages"])[first_indices]
        texts = []
        page_hashes = self._hashed(shard) if len(repeated_ngrams) else {}
        for row_id, page in zip(shard["row"].to_pylist(), shard["page"].to_pylist()):
            blocks = page["blocks"]
            if row_id in page_hashes:
                _, ngrams, block_sizes = page_hashes[row_id]
                indices = np.searchsorted(repeated_ngrams[:-1], ngrams)
                doc_freqs = np.where(
                    repeated_ngrams[indices] == ngrams, totals[indices], 1
                )
                is_boilerplate = self._is_template(page, block_sizes, doc_freqs)
                blocks = [
                    block for block, drop in zip(blocks, is_boilerplate) if not drop
                ]
            texts.append(" ".join(block["text"] for block in blocks))
        return pa.array(texts, pa.string())

    def _is_template(
        self, page: dict, block_sizes: np.ndarray, doc_freqs: np.ndarray
    ) -> np.ndarray:
        """Flag a page's boilerplate blocks, given its n-grams' host-wide document frequencies."""
        n_host_pages = doc_freqs[-1]
        doc_freqs = doc_freqs[: -self.run_tokens]
        if doc_freqs.max(initial=1) < 2:
            return np.zeros(len(block_sizes), bool)
        word_counts = [block["text"].count(" ") + 1 for block in page["blocks"]]
        block_freqs = self._holders(doc_freqs, block_sizes, word_counts)
        p10, median = np.quantile(
            np.repeat(block_freqs, word_counts), [0.1, 0.5], method="lower"
        )
        if page["is_article"]:
            return block_freqs >= max(self.in_article, 2 * median)
        # Outside articles, boilerplate may dominate the page. It is not a near-duplicate if it appears
        # on many pages while 10% of the words are much rarer, or appears on half of the host's pages.
        adaptive_threshold = min(
            2 * median, max(self.in_article, 2 * p10), n_host_pages / 2
        )
        return block_freqs >= max(2, self.elsewhere, adaptive_threshold)

    def _holders(
        self, doc_freqs: np.ndarray, block_sizes: np.ndarray, word_counts: list[int]
    ) -> np.ndarray:
        """Return the lower median document frequency of each block's words, ignoring padding.

        Each word takes the highest document frequency of the n-grams that cover it.
        """
        token_freqs = np.ones(block_sizes.sum(), np.int64)
        for shift in range(self.run_tokens):
            window = token_freqs[shift : shift + len(doc_freqs)]
            np.maximum(window, doc_freqs, out=window)
        spans = zip(np.cumsum(block_sizes) - block_sizes, word_counts)
        return np.array(
            [
                np.sort(token_freqs[start : start + n])[(n - 1) // 2]
                for start, n in spans
            ]
        )

    def _hashed(self, shard: pa.Table) -> dict[int, _PageHashes]:
        """Return host-salted hashes, keyed by ``row``, for pages that have both a host and text.

        Outside articles, short blocks are padded with a token for their position in the markup, so
        a label that always appears in the same position also forms a repeated n-gram. Every page
        ends with a sentinel n-gram of empty tokens, whose frequency gives the host's page count.
        """
        shard = shard.filter(pc.is_valid(shard["host"]))
        pages = shard["page"].combine_chunks()
        width = self.run_tokens
        blocks = pages.field("blocks").flatten()
        if not len(blocks):
            return {}
        page_indices = pages.field("blocks").value_parent_indices().to_numpy()
        tokens, word_counts = _hash_words(blocks.field("text"))
        in_article = pages.field("is_article").to_numpy(zero_copy_only=False)[
            page_indices
        ]
        block_sizes = np.where(in_article, word_counts, np.maximum(word_counts, width))
        short_blocks = np.flatnonzero(block_sizes > word_counts)
        pad_tokens = window_hashes(
            [b" %d" % pos for pos in blocks.field("place").to_numpy()[short_blocks]], 1
        )
        pad_counts = (block_sizes - word_counts)[short_blocks]
        tokens = np.insert(
            tokens,
            np.cumsum(word_counts)[short_blocks].repeat(pad_counts),
            pad_tokens.repeat(pad_counts),
        )

        page_sizes = np.bincount(page_indices, block_sizes, len(pages)).astype(np.int64)
        tokens = np.insert(
            tokens, np.cumsum(page_sizes).repeat(width), window_hashes([b""], 1)
        )
        ngrams = combine_word_hashes(tokens, width)
        starts = np.cumsum(page_sizes + width) - page_sizes - width
        block_sizes_by_page = np.split(
            block_sizes, np.searchsorted(page_indices, np.arange(1, len(pages)))
        )
        spans = zip(
            shard["row"].to_pylist(),
            shard["host"].to_pylist(),
            starts,
            page_sizes,
            block_sizes_by_page,
        )
        return {
            row_id: _PageHashes(
                tokens[start : start + n + width] ^ host,
                ngrams[start : start + n + 1] ^ host,
                sizes,
            )
            for row_id, host, start, n, sizes in spans
            if n
        }


def _parse(html: bytes) -> tuple[list[Block], bool, int]:
    blocks, is_article = extract_content_blocks(html.decode(errors="replace"))
    return blocks, is_article, sum(len(block.text.encode()) + 1 for block in blocks)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all blocks, and the word count of each block.

    Words of up to 16 bytes use a vectorized hash over two uint64s; longer ones are hashed one by one.
    """
    data = " ".join(texts.to_pylist()).encode() + b" " + bytes(16)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIERS[0]
    for offset in (0, 8):
        hashes ^= uint64_view[starts + offset] & _LOW_BYTE_MASKS.take(
            lengths - offset, mode="clip"
        )
        for multiplier in _HASH_MULTIPLIERS:
            hashes *= multiplier
            hashes ^= hashes >> 32
    long_words = np.flatnonzero(lengths > 16)
    hashes = hashes.view(np.int64)
    hashes[long_words] = window_hashes(
        [data[start:end] for start, end in zip(starts[long_words], ends[long_words])], 1
    )
    block_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return hashes, np.diff(np.searchsorted(ends, block_ends), prepend=0)


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _find_duplicate_pages(shards: DataFrame) -> DataFrame:
    """Return, per ``shard``, the ``rows`` that duplicate an earlier page from the same host."""
    pages = shards.select("shard", posexplode("digests").alias("at", "digest"))
    pages = stored(pages.selectExpr("shard", "shard + at AS row", "digest"))
    digest_groups = pages.groupBy("digest").agg(
        F.min("row").alias("first"), F.count("*").alias("equal")
    )
    duplicate_groups = stored(digest_groups.filter("equal > 1"))
    duplicates = pages.join(duplicate_groups, "digest").filter(
        col("row") != col("first")
    )
    return duplicates.groupBy("shard").agg(collect_list("row").alias("rows"))


def _sum_ngram_counts(slot: pa.Table) -> pa.Table:
    """Sum a slot's partial counts and group the repeated n-grams by the shards containing them."""
    ngrams = _flatten_to_numpy(slot["runs"])
    shard_ids = slot["shard"].to_numpy()[
        slot["runs"].combine_chunks().value_parent_indices()
    ]
    _, group_ids = np.unique(ngrams, return_inverse=True)
    totals = np.bincount(group_ids, _flatten_to_numpy(slot["pages"])).astype(np.int64)[
        group_ids
    ]
    is_repeated = totals > 1
    return pa.table(
        _group_counts_by_key(
            "shard", shard_ids[is_repeated], ngrams[is_repeated], totals[is_repeated]
        )
    )


def _group_counts_by_key(
    key_column: str, keys: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Return one row per key, with n-grams and counts packed into arrays to reduce shuffle cost."""
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    offsets = pa.array(np.append(starts, len(keys)), pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, values[order]) for values in (ngrams, counts)
    ]
    return pa.record_batch(
        [pa.array(unique_keys), *lists], [key_column, "runs", "pages"]
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()
