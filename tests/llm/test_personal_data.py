"""Tests that anchor-based PII detection matches and extends a regex baseline. All PII is synthetic."""

import hashlib
import re
from random import Random

from pyspark.sql.functions import col

from ordermason.llm import queries
from ordermason.llm.personal_data import BASE_KINDS, find_personal_data, mask_spans
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_dataframe,
    make_documents,
    read_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def is_card(text: str) -> bool:
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(n - 9 * (n > 9) for n in weighted_digits) % 10 == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_regex_baseline_on_fuzzed_text(spark):
    fragments = [
        *"@@..++- ()0019",
        "255",
        "256",
        "a",
        "B.c",
        "é😀",
        "İ",
        "1.2.3",
        "555 0100",
    ]
    fragments += ["4111" * 2, "4111 1111 1111 1111", "+1 (202) ", "x@y.z", "\n", "٣"]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)]
    rows = find_personal_data(create_dataframe(spark, make_documents(texts))).collect()

    assert {span.kind for row in rows for span in row.spans} == set(BASE_KINDS)
    for row in rows:
        assert list(map(tuple, row.spans)) == find_base_spans(row.text), row.text


def test_masks_extended_pii_types_and_preserves_non_pii_text(spark):
    # The accounts and credentials are synthetic test data.
    expected = {
        "😀 Jo.Doe [at] example [dot] org!": "😀 [SPELLED_EMAIL]!",
        "Tel: (202) 555-0100, hotel 2025550100": "Tel: [LOCAL_PHONE], hotel 2025550100",
        "ftp://jo:pass-word@example.org/a": "ftp://[LOGIN]/a",
        "IBAN GB82 WEST 1234 5698 7654 32 is mine": "IBAN [IBAN] is mine",
        "Account no. 12-345-678": "Account no. [ACCOUNT]",
        'my_token = "madeup123"': 'my_token = "[SECRET]"',
        "at 12b Old Mill Road, later": "at [ADDRESS], later",
        "a@b.cd or 10.0.0.1": "[EMAIL] or [IP]",
    }
    non_pii_texts = [
        "IBAN GB82 WEST 1234 5698 7654 34",
        "a secret: nothing",
        "3 cars on the road",
        "",
    ]
    expected |= {text: text for text in non_pii_texts}
    spans_df = find_personal_data(create_dataframe(spark, make_documents(expected)))
    masked_df = spans_df.withColumn("hidden", mask_spans(col("text"), col("spans")))
    assert collect_by_key(masked_df, "text", "hidden") == expected


def test_handles_edge_case_rows_and_anchor_dense_text(spark):
    fragments = "1", "@", "a", "+1x", "x@y", "tel ", "://", "token#"
    anchor_dense_texts = [fragment * 50_000 + " a@b.cd" for fragment in fragments]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, EDGE_CASE_DOCUMENTS + make_documents(anchor_dense_texts)
        )
    )
    result_df = find_personal_data(docs)

    assert result_df.columns == docs.columns
    span_counts = sorted(len(row.spans) for row in result_df.select("spans").collect())
    assert span_counts == [0] * len(EDGE_CASE_DOCUMENTS) + [1] * len(anchor_dense_texts)
    assert find_personal_data(create_dataframe(spark, [])).isEmpty()


def test_query_counts_and_hashes_base_spans(spark, corpus):
    actual = collect_by_key(
        queries.personal_data(spark, corpus), "doc_id", "n_card", "base_sha256"
    )
    for row in read_rows(corpus, "documents"):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_base_spans(row["text"])
        )
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual[row["doc_id"]] == (serialized_spans.count("card"), digest)
