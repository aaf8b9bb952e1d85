"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import hashlib
import struct
from random import Random

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from ordermason.llm import queries
from ordermason.llm.bpe import BytePairCodec
from ordermason.llm.vocabularies import (
    SPLIT_PATTERN,
    read_ranks,
    resolve_vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    make_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(resolve_vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("name", "inline"),
    [("byte_bpe_50k.tiktoken", False), ("byte_bpe_multi_50k.tiktoken", True)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, inline):
    fragments = [
        *"aaeeo   ..--00\n\n\t\r\x00\x1c\x85\xa0\u2028\u3000\ufeff",
        "'s",
        "'LL",
        "th",
        "ing",
    ]
    fragments += ["é", "e\u0301", "ß", "Ж", "漢", "한", "😀", "½", "٣", "<|endoftext|>"]
    rng = Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += ["a" * 20_001, "ab" * 5000, " " * 3000 + "x", "=" * 777]
    codec = BytePairCodec(
        read_ranks(resolve_vocabulary_path(name)), inline_ranks=inline
    )
    reference = build_tiktoken_encoding(name)

    docs = with_conflicting_columns(
        create_dataframe(spark, EDGE_CASE_DOCUMENTS + make_documents(texts))
    )
    encoded = codec.encode(docs, shared_words=500)
    rows = encoded.select(
        "text", "token_ids", codec.decode(col("token_ids")), "word"
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + len(texts)
    for text, token_ids, decoded, extra in rows:
        assert token_ids == reference.encode_ordinary(text or ""), text
        assert (decoded, extra) == ((text or "").encode(), "extra")


def test_rejects_incomplete_vocabulary_and_unknown_token_id(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    with pytest.raises(Exception, match="not in the vocabulary"):
        spark.range(1).select(codec.decode(lit([97, 256]))).collect()


def test_round_trip_query_hashes_match_tiktoken(spark, corpus):
    reference = build_tiktoken_encoding("byte_bpe_50k.tiktoken")
    hash_columns = ("ids_sha256", "decoded_sha256")
    actual = collect_by_key(
        queries.token_round_trip(spark, corpus), "doc_id", "n_tokens", *hash_columns
    )
    for row in read_rows(corpus, "documents"):
        token_ids = reference.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), row["text"].encode()
        hashes = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert actual[row["doc_id"]] == (len(token_ids), *hashes)
