"""Shared text, tokenization and hashing helpers for column expressions and UDFs."""

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count, sha2, split
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from ordermason.llm.columns import column
from ordermason.llm.shipping import ship_library

# Words are delimited by ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(name: str) -> Column:
    """Cast column ``name`` to string, replacing null with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest of a binary or UTF-8 string column as lowercase hex."""
    return sha2(value, 256)


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def non_blank_lines(text: Column) -> Column:
    """Split ``text`` on line feeds and drop blank lines."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def apply_text_udf(
    func: Callable[[bytes], Any], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to the UTF-8 bytes of ``text``, which must not be null."""
    ship_library(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return arrow_udf(process_batch, spark_type)(text.cast("binary"))


def window_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` words, in order."""
    return combine_word_hashes(
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)), width
    )


def combine_word_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute :func:`window_hashes` from precomputed 64-bit word hashes."""
    hashes, num_windows = hashes.view(np.uint64), max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * _WINDOW_MULTIPLIER + hashes[offset : offset + num_windows]
    return combined.view(np.int64)


def coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the windows of ``width`` at ``starts``."""
    mask = np.zeros(length, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


class WordCache(dict):
    """A bounded cache for ``compute(word)`` that skips long words and is cleared when full."""

    CAPACITY = 300_000
    LONGEST_WORD = 64

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        value = self._compute(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.CAPACITY:
                self.clear()
            self[word] = value
        return value
