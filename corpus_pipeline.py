"""Pipeline from raw documents to mixed, tokenized training data, built on ``ordermason.llm``.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
but the last preserve their input columns, regardless of column names. Every stage treats null text
as empty, processes text without truncation, allows nulls in any other column, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ordermason.llm import queries
from ordermason.llm.jaccard_join import JaccardJoin
from ordermason.llm.scale import stored
from ordermason.llm.stream_dedup import drop_exact_duplicates
from ordermason.llm.texts import text_or_empty

# The broadcast table of encoded words passes through the driver, whose memory usage has grown by
# the last stage. A lower limit costs some executor time but does not change the tokens.
_MAX_BROADCAST_WORDS = 100_000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled data and drop rows scoring >= 0.5. Keeps duplicates."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ``doc_id`` in each cluster.

    Texts with no words never match another text and are always kept.
    """
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times and return the rows in training order.

    Texts with no words are dropped. A null source is treated as a separate source.
    """
    return queries.build_source_mixer().mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check."""
    codec = queries.load_codec(inline_ranks=False)
    token_ids = col("token_ids")
    return (
        codec.encode(docs, shared_words=_MAX_BROADCAST_WORDS)
        .withColumn("n_tokens", size(token_ids).cast("long"))
        .withColumn(
            "round_trip",
            codec.decode(token_ids) == text_or_empty("text").cast("binary"),
        )
        .drop("text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in shared scratch space."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
