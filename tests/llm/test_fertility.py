"""Tests for quality metrics against reference counts, and for per-language threshold bands."""

import math
import re
from collections import Counter
from random import Random

import pytest
import sentencepiece

from ordermason.llm import queries
from ordermason.llm.fertility import FertilityRules
from ordermason.llm.vocabularies import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    document,
    create_dataframe,
    prose,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def to_ethiopic(text: str) -> str:
    return "".join(
        chr(0x1200 + ord(char) - 97) if char.isalpha() else char for char in text
    )


def test_base_metrics_on_edge_case_rows(spark):
    texts = [
        "a\na\r\na\n \n \n#<\n#<",
        "a b c d e " * 2 + prose(1, 40),
        "x " * 6,
        prose(1, 10),
    ]
    rows = EDGE_CASE_DOCUMENTS + [document(9, text) for text in texts]
    result_df = FertilityRules().judge(
        with_conflicting_columns(create_dataframe(spark, rows))
    )

    expected = [(row[0], *compute_base_metrics(row[1])) for row in rows]
    assert_same_rows(
        result_df.select("doc_id", *BASE_METRIC_COLUMNS).collect(), expected
    )
    assert result_df.filter("kept <=> base_failed OR kept IS NULL").isEmpty()
    assert FertilityRules().judge(create_dataframe(spark, [])).isEmpty()


def test_token_metrics_match_full_text_tokenization(spark):
    text = f"{prose(1, 20)} 😀 {to_ethiopic('abc')}"
    tokenizer = sentencepiece.SentencePieceProcessor(
        str(resolve_vocabulary_path("piece_bpe_32k.model"))
    )
    token_ids = tokenizer.encode(text)
    probabilities = [count / len(token_ids) for count in Counter(token_ids).values()]
    row = FertilityRules().measure(create_dataframe(spark, [document(1, text)])).first()

    assert (row.n_tokens, row.script) == (len(token_ids), "Latin")
    assert row.byte_fallback_share == pytest.approx(
        sum(map(tokenizer.is_byte, token_ids)) / len(token_ids)
    )
    assert row.token_entropy == pytest.approx(
        -sum(p * math.log(p, len(token_ids)) for p in probabilities)
    )


def test_bands_are_per_language_with_script_fallback(spark):
    rng = Random(1)
    ethiopic_text = to_ethiopic(prose(99, 200))
    # The corrupted texts are synthetic test data.
    cases = {
        -1: (
            "en",
            " ".join(f"{rng.getrandbits(64):x}" for _ in range(200)),
            "chars_per_token",
        ),
        -2: (
            "en",
            " ".join("the," * 9 + word for word in prose(1, 200).split()),
            "token_entropy",
        ),
        -3: ("en", ethiopic_text, "byte_fallback_share"),
        -4: ("am", ethiopic_text, None),
        -5: (None, ethiopic_text, None),
        -6: ("rare", prose(1, 200).replace(" ", " \x00\x00"), "byte_fallback_share"),
    }
    rows = [document(n, prose(n, 200)) for n in range(30)]
    rows += [document(n, to_ethiopic(prose(n, 200)), "am") for n in range(30, 60)]
    rows += [document(doc_id, text, lang) for doc_id, (lang, text, _) in cases.items()]
    actual = collect_by_key(
        FertilityRules().judge(create_dataframe(spark, rows)),
        "doc_id",
        "kept",
        "out_of_band",
    )

    for doc_id, (is_kept, reasons) in actual.items():
        expected_reason = cases[doc_id][2] if doc_id in cases else None
        assert (
            (not is_kept and expected_reason in reasons) if expected_reason else is_kept
        ), (doc_id, reasons)


def test_query_matches_reference_metrics_and_retains_high_quality_documents(
    spark, corpus
):
    actual = collect_by_key(
        queries.quality_rules(spark, corpus), "doc_id", *BASE_METRIC_COLUMNS, "kept"
    )
    for row in read_rows(corpus, "documents"):
        assert actual[row["doc_id"]][:-1] == compute_base_metrics(row["text"])

    labels = read_rows(corpus, "labels")
    outcomes = Counter((row["quality"], *actual[row["doc_id"]][-2:]) for row in labels)
    assert outcomes[1, False, False] <= 0.01 * outcomes[1, False, True]
    assert outcomes[0, False, False] > outcomes[0, False, True]
