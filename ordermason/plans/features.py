"""Write churn features: the daily table, backfills, the offline store and training sets."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, struct

from ordermason.functions.dates import midnight_after
from ordermason.functions.frames import union_all
from ordermason.operators.features import churn_features
from ordermason.operators.keys import get_latest_per_key
from ordermason.operators.labels import training_set, write_order
from ordermason.sources.inputs import Inputs
from ordermason.sources.warehouse import Warehouse

FEATURE_TABLE = ("curated", "contractor_churn_features")
SERVING_TABLE = ("serving", "latest_features")
TRAINING_TABLE = ("curated", "churn_training_set")

# Offline store schema, limited to the three data types that its consumers support.
FEATURE_TYPES = {
    "record_id": "string",
    "event_time": "string",
    "plan_type": "string",
    "plan_tier": "bigint",
    "region": "string",
    "days_on_platform": "bigint",
    "months_on_platform": "bigint",
    "days_since_last_order": "bigint",
    "orders_l30d": "bigint",
    "orders_l60d": "bigint",
    "orders_l90d": "bigint",
    "orders_lifetime": "bigint",
    "spend_l30d": "double",
    "spend_l90d": "double",
    "spend_lifetime": "double",
    "avg_order_value_lifetime": "double",
    "cancelled_orders_lifetime": "bigint",
    "cancellation_rate_pct": "double",
    "order_count_mom_delta": "bigint",
    "spend_mom_delta": "double",
    "avg_days_between_orders": "double",
    "stddev_days_between_orders": "double",
    "orders_l30d_share": "double",
    "spend_l90d_share": "double",
}
# Legacy columns that are no longer populated.
RETIRED_FEATURES = ("orders_l7d", "write_id")

_FEATURE_KEY = ("record_id", "event_time")


def compute_features(inputs: Inputs, *dates: date) -> DataFrame:
    """Compute churn features for all contractors on the given snapshot dates."""
    return churn_features(inputs.current_contractors(), inputs.orders(), dates)


def store_features(warehouse: Warehouse, inputs: Inputs, snapshot: date) -> DataFrame:
    """Overwrite ``curated.contractor_churn_features`` with the features as of ``snapshot``."""
    return warehouse.table(*FEATURE_TABLE).replace(compute_features(inputs, snapshot))


def backfill_features(
    warehouse: Warehouse, inputs: Inputs, dates: Sequence[date]
) -> DataFrame:
    """Backfill ``curated.churn_feature_snapshots`` for all ``dates`` in a single pass.

    Existing snapshots for these dates are overwritten. Returns the full table.
    """
    snapshots = warehouse.snapshots("curated", "churn_feature_snapshots", "event_time")
    snapshots.write(compute_features(inputs, *dates))
    return snapshots.read()


class FeatureStore:
    """The offline store ``curated.feature_store``, with daily snapshots retained indefinitely.

    ``features`` declares the current columns and their types. Columns can be added but not dropped.
    A ``retired`` column keeps its historical values and is null in new snapshots.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        features: Mapping[str, str] = FEATURE_TYPES,
        retired: Sequence[str] = RETIRED_FEATURES,
    ):
        self.features = features
        self.retired = retired
        self._table = warehouse.snapshots("curated", "feature_store", "snapshot")
        self._serving = warehouse.table(*SERVING_TABLE)

    def import_history(self, history: DataFrame) -> None:
        """Import all rows and columns from a legacy system. Imported rows are never overwritten.

        Each import is written to its own partition and deduplicated against previous imports.
        """
        common_columns = [name for name in history.columns if name in self.features]
        typed_df = history.withColumns(
            {
                name: _conform_column(name, self.features[name])
                for name in common_columns
            }
        )
        prior_imports = [
            name for name in self._table.folders() if name.startswith("imported")
        ]
        if prior_imports:
            dedup_key = struct(
                *[
                    name
                    for name in (*_FEATURE_KEY, "write_id")
                    if name in typed_df.columns
                ]
            )
            stored_df = union_all([self._table.read(), typed_df.limit(0)])
            imported_keys = stored_df.filter(
                col("snapshot").isin(prior_imports)
            ).select(dedup_key.alias("_write"))
            typed_df = typed_df.join(
                imported_keys, dedup_key == col("_write"), "left_anti"
            )
        partition = lit(f"imported-{len(prior_imports) + 1}")
        self._table.write(typed_df.withColumn("snapshot", partition), gather=False)

    def append(self, df: DataFrame) -> None:
        """Add the daily snapshots in ``df``, overwriting any existing snapshot for the same day.

        The write fails and stores nothing if any row has a null ``record_id`` or ``event_time``.
        """
        allowed_columns = {*self.features, *self.retired, "snapshot"}
        if dropped := ", ".join(
            name for name in self._table.schema().names if name not in allowed_columns
        ):
            raise ValueError(
                f"Stored features can be retired but not deleted: {dropped}."
            )
        typed_df = df.select(
            *[_conform_column(*feature) for feature in self.features.items()]
        )
        partition = col("event_time").cast("string")
        self._table.write(typed_df.withColumn("snapshot", partition), gather=False)

    def read(self) -> DataFrame:
        """Read all rows, with the declared feature columns ordered before the retired ones."""
        stored_df = self._table.read().drop("snapshot")
        column_order = dict.fromkeys(
            [*self.features, *self.retired, *stored_df.columns]
        )
        return stored_df.select(
            *[name for name in column_order if name in stored_df.columns]
        )

    def renew_serving_table(self) -> DataFrame:
        """Bring ``serving.latest_features`` up to each contractor's newest stored row.

        Only the partitions added since the last renewal are read, unless one has been replaced.
        """
        folders = self._table.folders()
        processed_folders = self._serving.notes().get("covers", {})
        if processed_folders and processed_folders == folders:
            return self._serving.read()
        features_df = self.read()
        if processed_folders and processed_folders.items() <= folders.items():
            new_df = self._table.read().filter(
                ~col("snapshot").isin(*processed_folders)
            )
            features_df = union_all(
                [new_df.select(*features_df.columns), self._serving.read()]
            )
        return self._serving.replace(
            _get_latest_features(features_df), {"covers": folders}
        )


def add_snapshot(warehouse: Warehouse, inputs: Inputs, snapshot: date) -> None:
    """Write a day's features, append them to the offline store and refresh the serving table.

    A day's drop is loaded the next day. Later loads are excluded to keep reruns idempotent.
    """
    snapshot_inputs = inputs.as_loaded_before(midnight_after(snapshot, 1))
    store = FeatureStore(warehouse)
    store.append(store_features(warehouse, snapshot_inputs, snapshot))
    store.renew_serving_table()


def _conform_column(name: str, data_type: str) -> Column:
    value = col(name).cast(data_type)
    if name in _FEATURE_KEY:
        value = coalesce(value, raise_error(f"A feature row has no {name}."))
    return value.alias(name)


def publish_latest_features(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Replace ``serving.latest_features`` by each contractor's newest row in ``store``.

    The day described decides, not the time of writing; ``write_id`` only settles ties.
    """
    return warehouse.table(*SERVING_TABLE).replace(_get_latest_features(features_df))


def _get_latest_features(features_df: DataFrame) -> DataFrame:
    tiebreakers = write_order() if "write_id" in features_df.columns else []
    return get_latest_per_key(features_df, ["record_id"], ["event_time", *tiebreakers])


def store_training_set(
    warehouse: Warehouse, inputs: Inputs, observed_through: date
) -> DataFrame:
    """Overwrite ``curated.churn_training_set`` with the requested examples from the offline store.

    Each example includes its contractor's ``served_event_time`` to indicate feature staleness.
    """
    store = FeatureStore(warehouse)
    requests = inputs.table("label_requests")
    stored_df = store.read()
    if "write_id" not in stored_df.columns:
        stored_df = stored_df.withColumn("write_id", lit(None).cast("bigint"))
    history = stored_df.withColumn("event_time", col("event_time").cast("date"))
    examples = training_set(requests, history, inputs.orders(), observed_through)
    serving_df = store.renew_serving_table().selectExpr(
        "record_id", "event_time AS served_event_time"
    )
    training_df = examples.join(serving_df, "record_id", "left").select(
        *requests.columns,
        col("event_time").cast("string"),
        *examples.drop(*requests.columns, "event_time").columns,
        "served_event_time",
    )
    return warehouse.table(*TRAINING_TABLE).replace(training_df)


def store_history_training_set(
    warehouse: Warehouse, inputs: Inputs, observed_through: date
) -> DataFrame:
    """Like :func:`store_training_set`, but read directly from a legacy system's feature history."""
    requests = inputs.table("label_requests")
    history = inputs.table("feature_history")
    examples = training_set(requests, history, inputs.orders(), observed_through)
    return warehouse.table(*TRAINING_TABLE).replace(examples)
