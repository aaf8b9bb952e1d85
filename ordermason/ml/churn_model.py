"""Feature preprocessing, training and scoring for the churn model."""

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, lit

from ordermason.domain import PLAN_TIERS, REGIONS

# Long-tailed features are log-transformed. Null and negative values are treated as 0.
LONG_TAILED_FEATURES = (
    "days_since_last_order",
    "days_on_platform",
    "orders_l30d",
    "orders_l90d",
    "orders_lifetime",
    "spend_l90d",
    "spend_lifetime",
    "cancellation_rate_pct",
    "avg_days_between_orders",
    "stddev_days_between_orders",
)
# Categorical features are one-hot encoded. Unknown values encode as all zeros.
CATEGORIES = {"plan_type": tuple(PLAN_TIERS), "region": REGIONS}

MODEL_INPUTS = {
    **{f"log_{name}": f"log1p(greatest({name}, 0))" for name in LONG_TAILED_FEATURES},
    **{
        f"is_{value}": f"double({name} <=> '{value}')"
        for name, values in CATEGORIES.items()
        for value in values
    },
    "never_bought": "double(orders_lifetime = 0)",
    "has_no_rhythm": "double(avg_days_between_orders IS NULL)",
    # Days since the last order, relative to the contractor's average order interval.
    "log_gaps_missed": "log1p(coalesce(days_since_last_order / (avg_days_between_orders + 1), 0))",
}


def logistic_regression(reg_param: float = 0.01) -> LogisticRegression:
    """Create the default classifier, which is well calibrated and cheap to train and score."""
    return LogisticRegression(
        labelCol="churned", family="binomial", regParam=reg_param, tol=1e-4
    )


def build_feature_pipeline() -> PipelineModel:
    """Build the stateless pipeline that assembles the ``features`` vector; it needs no fitting."""
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in MODEL_INPUTS.items())
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features"),
        ]
    )


def train(training_df: DataFrame, classifier: Estimator | None = None) -> PipelineModel:
    """Fit a preprocessing and classification pipeline on features with a ``churned`` label.

    If the training data is empty, the model predicts a probability of 0.5 for every row.
    """
    if training_df.isEmpty():
        baseline = SQLTransformer(
            statement="SELECT *, 0.5D AS stays, 0.5D AS goes FROM __THIS__"
        )
        assembler = VectorAssembler(
            inputCols=["stays", "goes"], outputCol="probability"
        )
        return PipelineModel([baseline, assembler])
    stages = [*build_feature_pipeline().stages, classifier or logistic_regression()]
    return Pipeline(stages=stages).fit(training_df)


def score(model: Model, features: DataFrame) -> DataFrame:
    """Add a ``churn_probability`` column to ``features``."""
    probabilities = vector_to_array(col("probability"))
    # A model trained without churned examples has only one class, so default to 0.
    churn = coalesce(get(probabilities, 1), lit(0.0))
    return model.transform(features).select(
        *features.columns, churn.alias("churn_probability")
    )
