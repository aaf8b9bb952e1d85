"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"

# Names that collide with the operators' internal or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "facts",
        "FACTS_",
        "id",
        "digest",
        "locator",
        "node",
        "size",
        "row",
    ),
    *(
        "position",
        "score",
        "spans",
        "label",
        "host",
        "rule",
        "token_ids",
        "shared_words",
        "word",
    ),
    *(
        "component_id",
        "n_shingles",
        "kept",
        "identity",
        "_metadata",
        "a.b",
        "two words",
    ),
)


def prose(seed: int, words: int = 60) -> str:
    """Generate sentences of synthetic words."""
    rng = Random(seed)
    syllables = (
        "an ber con de el for gen in lo men nor or per que ra sen ter un ver".split()
    )
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return " ".join(
        f"{word}." if index % 11 == 10 else word for index, word in enumerate(tokens)
    )


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, text and len(text) or None


LONG_TEXT = prose(0, 60_000)

# Nulls in every column, empty and very long texts, a duplicate id and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    document(1, None),
    document(2, ""),
    document(3, " \t\n\x0b\x0c\r"),
    *[document(4, prose(4))] * 2,
    document(None, prose(5), None, None),
    document(6, prose(6), None, None),
    document(6, "Ünï\u00a0cödé 😀 \x00 漢字"),
    document(8, LONG_TEXT),
]


def create_arrow_table(
    rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(
    spark, rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl)).coalesce(2)


def make_documents(texts: Iterable[str | None], first: int = 100) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, first)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def append_parquet_file(
    folder: Path, rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, ddl), folder / f"{uuid.uuid4()}.parquet")
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def compute_jaccard_components(
    texts: dict, min_similarity: str = "0.8", shingle_size: int = 5
) -> dict:
    """Map each id to its shingle count and component id, using all-pairs Jaccard similarity."""

    def build_shingles(text: str | None) -> set:
        words = split_words(
            re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        )
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    threshold = Fraction(min_similarity)
    shingles = {key: build_shingles(text) for key, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    return {
        key: (len(shingles[key]), root)
        for key, root in find_connected_components(shingles, edges).items()
    }
