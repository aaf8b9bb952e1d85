"""Segment contractors with purchases by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, lit

from ordermason.ml.scaling import standardized_logs
from ordermason.session import materialize

_RFM_FEATURES = ("days_since_last_order", "orders_lifetime", "spend_lifetime")
_SEEDS = range(10)


def rfm_segments(features: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign a k-means ``segment`` to each contractor with at least one purchase.

    Segment 1 has the lowest average spend. Fewer than ``num_segments`` are used only if there are
    fewer distinct RFM feature vectors.
    """
    has_orders = col("orders_lifetime") > 0
    buyers = materialize(
        features.filter(has_orders).select("record_id", *_RFM_FEATURES)
    )
    num_clusters = buyers.select(*_RFM_FEATURES).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return buyers.withColumn("segment", lit(1))

    scaled_features = array(*standardized_logs(buyers, _RFM_FEATURES))
    train_df = buyers.withColumn("features", array_to_vector(scaled_features))
    # K-means can converge with an empty cluster; if so, retry with another seed.
    for seed in _SEEDS:
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(train_df)
        cluster_ids = _sort_clusters_by_spend(model, train_df)
        if len(cluster_ids) == num_clusters:
            break
    else:
        raise RuntimeError(
            f"K-means left one of {num_clusters} segments empty from every start."
        )
    segment = array_position(lit(cluster_ids), col("prediction")).cast("int")
    return model.transform(train_df).select(*buyers.columns, segment.alias("segment"))


def _sort_clusters_by_spend(model: KMeansModel, df: DataFrame) -> list[int]:
    spend = vector_to_array(col("features"))[_RFM_FEATURES.index("spend_lifetime")]
    means = (
        model.transform(df)
        .groupBy("prediction")
        .agg(avg(spend).alias("spend"))
        .collect()
    )
    return [
        row.prediction
        for row in sorted(means, key=lambda row: (row.spend, row.prediction))
    ]
