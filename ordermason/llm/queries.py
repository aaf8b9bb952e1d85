"""Queries that run each operator on a full table with production settings.

The input folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, quality, toxic) and ``pages.parquet`` (page_id, url, html), each a file or a directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    size,
    transform,
    xxhash64,
)

from ordermason.llm.bpe import BytePairCodec, ids_sha256
from ordermason.llm.cotraining import CoTrainedQualityScorer
from ordermason.llm.fertility import FertilityRules
from ordermason.llm.jaccard_join import JaccardJoin
from ordermason.llm.main_text import MainTextExtractor
from ordermason.llm.mixing import SourceMixer, round_robin_weights
from ordermason.llm.personal_data import BASE_KINDS, find_personal_data
from ordermason.llm.scale import broadcast_if_small
from ordermason.llm.stream_dedup import StreamingDeduplicator
from ordermason.llm.texts import sha256, text_or_empty
from ordermason.llm.toxicity import PositiveUnlabelledTrainer, ToxicityModel
from ordermason.llm.url_filter import ALLOW, BLOCK, filter_urls, build_rule_table
from ordermason.llm.vocabularies import read_ranks, resolve_vocabulary_path
from ordermason.session import configure, scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``."""
    return configure(spark).read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are never used for training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train with toxic documents as positives. Negative labels only help estimate the class prior."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(
        ~is_held_out() & col("toxic").isin(0, 1)
    )
    # Training deduplicates identical texts, so the prior estimate must do the same.
    hashes = docs.select("doc_id", xxhash64(text_or_empty("text")).alias("hash"))
    labels_by_text = (
        hashes.join(labels, "doc_id").groupBy("hash").agg(avg("toxic").alias("toxic"))
    )
    prior = labels_by_text.agg(avg("toxic")).first()[0] or 0.0
    positive_ids = broadcast_if_small(labels.filter("toxic = 1").select("doc_id"))
    return PositiveUnlabelledTrainer().fit(
        docs.join(positive_ids, "doc_id", "left_semi"), docs, prior
    )


def build_source_mixer() -> SourceMixer:
    """Build a mixer that preserves the corpus size and caps each source at three epochs."""
    return SourceMixer(round_robin_weights(*SOURCE_WEIGHTS), budget=1.0, max_epochs=3)


def load_codec(
    tokenizer_dir: str | None = None, inline_ranks: bool = True
) -> BytePairCodec:
    """Load the BPE codec for the public byte-level vocabulary of 50,256 tokens."""
    ranks = read_ranks(resolve_vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir))
    return BytePairCodec(ranks, inline_ranks=inline_ranks)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count for each base kind."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha256(format_spans(filter_spans(*BASE_KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and connected component at Jaccard threshold 0.8."""
    components = JaccardJoin().components(read_table(spark, folder, "documents"))
    return components.select("doc_id", "n_shingles", "component_id")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's co-trained quality probability, marking scores >= 0.5 as ``kept``."""
    labels = (
        read_table(spark, folder, "labels")
        .filter(~is_held_out())
        .select("doc_id", "quality")
    )
    is_high_quality = col("score") >= 0.5
    return (
        CoTrainedQualityScorer()
        .score(read_table(spark, folder, "documents"), labels)
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            is_high_quality.cast("int").alias("predicted"),
            is_high_quality.alias("kept"),
            "content_score",
            "metadata_score",
        )
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, tokenizer metrics and whether it passes the rules."""
    evaluated_df = FertilityRules().judge(read_table(spark, folder, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return evaluated_df.select(
        *leading_columns,
        *[name for name in evaluated_df.columns if name not in leading_columns],
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each document, the canonical document with the same text and the group size."""
    deduplicator = StreamingDeduplicator(
        spark, f"{folder}/documents.parquet", scratch_folder(spark)
    )
    decisions = deduplicator.catch_up().decisions()
    return decisions.drop("locator").withColumnRenamed("digest", "text_sha256")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    bpe, token_ids = load_codec(), col("token_ids")
    return bpe.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        ids_sha256(token_ids).alias("ids_sha256"),
        sha256(bpe.decode(token_ids)).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return MainTextExtractor().extract(read_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    return build_source_mixer().usage(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule or alias."""
    verdicts = filter_urls(
        read_table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, classifying scores >= 0.5 as toxic."""
    scored_df = train_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
