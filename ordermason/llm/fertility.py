"""Document quality rules based on tokenization metrics from public tokenizers.

Tokenizer vocabularies are trained on large amounts of ordinary prose, so low-quality text shows up
as an unusual number of characters per token, frequent byte fallback, or low token entropy. Typical
values vary by language, so each metric gets a tolerance band around its per-language median,
computed over the whole corpus. Languages with too few documents fall back to their script's band.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import regex
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile,
    regexp_count,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from ordermason.llm.columns import column
from ordermason.llm.scale import attach_lookup, stored
from ordermason.llm.texts import (
    WordCache,
    coverage_mask,
    non_blank_lines,
    apply_text_udf,
    text_or_empty,
    window_hashes,
)
from ordermason.llm.vocabularies import (
    SPLIT_PATTERN,
    read_ranks,
    resolve_vocabulary_path,
)

SCRIPTS = (
    "Unknown Latin Cyrillic Greek Armenian Georgian Hebrew Arabic Ethiopic Devanagari Bengali "
    "Tamil Telugu Thai Khmer Hangul Hiragana Katakana Han"
).split()

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5
# Entropy grows with text length, so it is computed over windows of this many tokens.
_ENTROPY_WINDOW = 64
# Word count at which a metric's sampling noise equals its variation between documents.
_NOISY_WORDS = 100
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, script string, n_tokens long, "
    "chars_per_token double, byte_fallback_share double, token_entropy double"
)


@dataclass(frozen=True)
class ToleranceBand:
    """Allowed distance ``below`` and ``above`` a metric's median; None means unbounded.

    Both limits are in standard deviations, estimated from the narrower half of the interquartile
    range so that outliers on one side cannot widen the band. ``floor`` is the minimum estimate.
    """

    below: float | None
    above: float | None
    floor: float


DEFAULT_BANDS = {
    "chars_per_token": ToleranceBand(below=6, above=6, floor=0.04),
    "byte_fallback_share": ToleranceBand(below=None, above=5, floor=0.02),
    "token_entropy": ToleranceBand(below=4, above=None, floor=0.008),
}


@dataclass(frozen=True)
class FertilityRules:
    """Rejects documents that are too short, repetitive, or tokenization outliers in their language.

    ``pieces`` is a SentencePiece model with byte fallback and ``ranks`` a byte-level rank file,
    both in ``tokenizer_dir``. A language or script gets tolerance bands when at least
    ``least_documents`` of its documents pass the base rules. Bands are wider for short texts,
    whose metrics are noisier.
    """

    bands: Mapping[str, ToleranceBand] = field(default_factory=DEFAULT_BANDS.copy)
    least_words: int = 10
    most_repeated_percent: int = 20
    least_documents: int = 20
    tokenizer_dir: str | None = None
    pieces: str = "piece_bpe_32k.model"
    ranks: str = "byte_bpe_multi_50k.tiktoken"
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``language`` and the following full-text metrics for each row of ``docs``.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``).
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
        - ``script``: the most frequent script, with ties broken by order in ``SCRIPTS``.
        - ``n_tokens`` and ``byte_fallback_share``: SentencePiece token count and fallback rate.
        - ``chars_per_token``: across both tokenizers, excluding whitespace between words.
        - ``token_entropy``: SentencePiece entropy in 64-token windows, relative to the maximum.

        The three ratios are null for a text without words.
        """
        tokenizers = docs.sparkSession.sparkContext.broadcast(
            _Tokenizers(
                resolve_vocabulary_path(self.pieces, self.tokenizer_dir).read_bytes(),
                read_ranks(resolve_vocabulary_path(self.ranks, self.tokenizer_dir)),
            )
        )
        text = text_or_empty(self.text_column)
        lines = non_blank_lines(text)
        return docs.select(
            column(self.id_column),
            column(self.language_column).cast("string").alias("language"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            (size(lines) - size(array_distinct(lines)))
            .cast("long")
            .alias("n_dup_lines"),
            apply_text_udf(
                lambda raw: tokenizers.value.measure(raw), _METRICS_SCHEMA, text
            ).alias("measures"),
        ).select(
            column(self.id_column), "language", "n_symbols", "n_dup_lines", "measures.*"
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`measure` output with ``base_failed``, ``out_of_band`` and ``kept``.

        ``out_of_band`` lists the metrics outside their tolerance band; bounds are inclusive.
        A document is kept if it passes the base rules and no metric is out of band. Null or empty
        text fails the base rules. A null language falls back to its script's bands; if there are
        none, only the base rules apply. Ids may be null or duplicated, and every row is counted and
        preserved. Empty input returns empty output. All other columns are dropped, regardless of
        name.
        """
        is_short = col("n_words") < self.least_words
        is_repetitive = 100 * col("n_repeat_words") > self.most_repeated_percent * col(
            "n_words"
        )
        metrics = stored(
            self.measure(docs).withColumn("base_failed", is_short | is_repetitive)
        )
        joined, lang_stats_col = attach_lookup(
            metrics, col("language"), self._norms(metrics, "language")
        )
        joined, script_stats_col = attach_lookup(
            joined, col("script"), self._norms(metrics, "script")
        )
        quartiles = coalesce(
            col(lang_stats_col)["quartiles"], col(script_stats_col)["quartiles"]
        )
        violations = [
            when(self._is_outside(name, quartiles[name]), name) for name in self.bands
        ]
        return (
            joined.withColumn("out_of_band", array_compact(array(*violations)))
            .withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
            .drop(lang_stats_col, script_stats_col)
        )

    def _norms(self, metrics: DataFrame, group_col: str) -> DataFrame:
        """Compute exact quartiles per group. Rounding limits the distinct values Spark tracks."""
        quartiles = [
            percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in self.bands
        ]
        return stored(
            metrics.filter(~col("base_failed") & col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(struct(*quartiles).alias("quartiles"), count("*").alias("documents"))
            .filter(col("documents") >= self.least_documents)
        )

    def _is_outside(self, metric: str, quartiles: Column) -> Column:
        band = self.bands[metric]
        q1, median, q3 = (quartiles[index] for index in range(3))
        stddev = greatest(least(median - q1, q3 - median) / 0.6745, lit(band.floor))
        noise_factor = sqrt(1 + try_divide(lit(_NOISY_WORDS), "n_words"))
        z_score = (col(metric) - median) / (stddev * noise_factor)
        return (-z_score > lit(band.below)) | (z_score > lit(band.above))


class _Tokenizers:
    """Both tokenizers, broadcast to the executors and loaded lazily by each worker."""

    def __init__(self, piece_model: bytes, ranks: Mapping[bytes, int]):
        self._piece_model = piece_model
        self._ranks = ranks

    def measure(self, raw: bytes) -> tuple:
        """Compute the metrics for one text, in ``_METRICS_SCHEMA`` order."""
        words = raw.split()
        if not words:
            return 0, 0, 0, SCRIPTS[0], 0, None, None, None
        utf32_bytes = b"".join(words).decode(errors="replace").encode("utf-32-le")
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        script_counts = np.bincount(self._script_of[code_points])
        script_counts[0] = 0

        tokens = np.frombuffer(
            b"".join(map(self._tokens_of.__getitem__, words)), np.int32
        )
        piece_ids = tokens[tokens >= 0]
        return (
            len(words),
            len(code_points),
            _count_repeated_words(words),
            SCRIPTS[script_counts.argmax()],
            len(piece_ids),
            2 * len(code_points) / len(tokens),
            self._is_byte[piece_ids].mean(),
            _relative_entropy(piece_ids),
        )

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._piece_model)

    @cached_property
    def _tokens_of(self) -> WordCache:
        """Per-word cache of packed SentencePiece ids, followed by a -1 per byte-level token."""
        byte_bpe = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

        def tokenize_word(raw: bytes) -> bytes:
            word = raw.decode(errors="replace")
            placeholders = [-1] * len(byte_bpe.encode_ordinary(f" {word}"))
            return np.array(
                self._pieces.encode(word) + placeholders, np.int32
            ).tobytes()

        return WordCache(tokenize_word)

    @cached_property
    def _is_byte(self) -> np.ndarray:
        return np.array(
            [self._pieces.is_byte(piece_id) for piece_id in range(len(self._pieces))]
        )

    @cached_property
    def _script_of(self) -> np.ndarray:
        """Lookup table from code point to its script's index in ``SCRIPTS``, or 0 if unlisted."""
        all_chars = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        table = np.zeros(len(all_chars), np.uint8)
        for index, script in enumerate(SCRIPTS[1:], start=1):
            for match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
                table[match.start() : match.end()] = index
        return table


def _relative_entropy(piece_ids: np.ndarray) -> float:
    window_ids = np.arange(len(piece_ids)) // _ENTROPY_WINDOW
    sizes, (_, counts) = np.bincount(window_ids), np.unique(
        (window_ids << 32) + piece_ids, return_counts=True
    )
    return 1 - counts @ np.log2(counts) / max(sizes @ np.log2(sizes), 1)


def _count_repeated_words(words: list[bytes]) -> int:
    ngram_hashes = window_hashes(words, _REPEAT_WINDOW)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(coverage_mask(starts, _REPEAT_WINDOW, len(words)).sum())
