"""Predict which addresses the provider will not find.

Each query is described by categorical features, hashed into the ``trait`` column: its street, its
street and postcode, its format pattern and its character trigrams. The model counts successful and
failed lookups per feature, and fits a logistic regression on statistics derived from those counts.
A typo shows up as a trigram that occurs in no successfully resolved address.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warmjoin.functions import addresses
from warmjoin.functions.times import timestamp_ntz_lit
from warmjoin.models.logistic import Logistic
from warmjoin.operators.lookup import QUERY
from warmjoin.operators.sizes import task_count
from warmjoin.operators.skew import join_by_key
from warmjoin.sources.scratch import materialize
from warmjoin.sources.store import Table
from warmjoin.sources.workspace import Workspace

LABEL = "not_found"
_FEATURE_TYPES = ("street", "place", "outline", "triple")
_FEATURES = [
    f"{feature_type}_{metric}"
    for feature_type in _FEATURE_TYPES
    for metric in ("novelty", "failure_rate")
]


@dataclass(frozen=True)
class FailureModel:
    """Lookup counts per categorical feature (potentially a large table) and the regression weights."""

    trait_counts: DataFrame
    logistic: Logistic

    @classmethod
    def train(cls, train_df: DataFrame, model_dir: str) -> "FailureModel":
        """Train on distinct queries labeled with ``not_found``, and save the model."""
        spark = train_df.sparkSession
        counts_table, weights_table = _get_model_tables(spark, model_dir)
        version = counts_table.next_number()
        features = _extract_traits(train_df)
        count_aggs = F.count_if(~F.col(LABEL)).alias("found"), F.count_if(LABEL).alias(
            "failed"
        )
        counts = counts_table.write(features.groupBy("trait").agg(*count_aggs), version)

        # Use leave-one-out counts to avoid target leakage: an unseen query won't be in the counts either.
        failure = F.col(LABEL).cast("int")
        leave_one_out = join_by_key(features, counts, "trait").withColumns(
            {
                "found": F.col("found") - (1 - failure),
                "failed": F.col("failed") - failure,
            }
        )
        logistic = Logistic.fit(
            materialize(_build_features(leave_one_out, train_df.columns)),
            _FEATURES,
            LABEL,
        )
        weights_table.write(logistic.to_frame(spark), version)
        return cls(counts, logistic)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FailureModel":
        """Load the latest fully written version of the model."""
        counts_table, weights_table = _get_model_tables(spark, model_dir)
        logistic = Logistic.from_frame(weights_table.read())
        return cls(counts_table.read(weights_table.numbers()[-1]), logistic)

    def score(self, queries: DataFrame) -> DataFrame:
        """Add the predicted not-found ``probability`` to each distinct ``query_text``."""
        counts = join_by_key(
            _extract_traits(queries), self.trait_counts, "trait"
        ).fillna(0, ["found", "failed"])
        probability = self.logistic.probability().alias("probability")
        return _build_features(counts, queries.columns).select(
            *queries.columns, probability
        )


def _get_model_tables(spark: SparkSession, model_dir: str) -> tuple[Table, Table]:
    return Table(spark, f"{model_dir}/trait_counts"), Table(
        spark, f"{model_dir}/weights"
    )


def _extract_traits(queries: DataFrame) -> DataFrame:
    """Return one row per query and categorical feature, with ``kind`` indexing ``_FEATURE_TYPES``."""
    # Repartition first: each query explodes into dozens of rows, which Spark can't infer from the file size.
    parsed = queries.repartition(task_count(queries), QUERY).withColumn(
        "plain", addresses.simplify_address(QUERY)
    )
    parsed = parsed.withColumn("street", addresses.extract_street("plain"))
    street_postcode = F.concat_ws(" ", "street", addresses.extract_postcode("plain"))
    features = F.concat(
        F.array("street", street_postcode, addresses.extract_format_pattern(QUERY)),
        addresses.extract_trigrams("plain"),
    )
    exploded = parsed.select(
        *queries.columns, F.posexplode(features).alias("index", "value")
    )
    type_index = F.least("index", F.lit(len(_FEATURE_TYPES) - 1))
    return exploded.select(
        *queries.columns,
        type_index.alias("kind"),
        F.xxhash64(type_index, "value").alias("trait"),
    )


def _build_features(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute each group's maximum novelty and failure rate per feature type."""
    found, failed = F.col("found"), F.col("failed")
    metrics = {
        "novelty": 1 / (1 + found),
        "failure_rate": failed / (failed + found + 1),
    }
    max_aggs = [
        F.max(F.when(F.col("kind") == index, value).otherwise(0.0)).alias(
            f"{feature_type}_{metric}"
        )
        for index, feature_type in enumerate(_FEATURE_TYPES)
        for metric, value in metrics.items()
    ]
    return counts.groupBy(group_cols).agg(*max_aggs)


def predict_lookup_failure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = datetime(2024, 4, 21),
) -> DataFrame:
    """Train a lookup failure model on responses before ``train_until`` and score the remaining queries.

    Queries are deduplicated to their first call without an error. The model is saved under ``model``.
    Returns each holdout query with its ``not_found`` label and the predicted ``probability``.
    """
    ws = Workspace(spark, data_dir, out_dir)
    has_no_results = F.coalesce(F.array_size("results"), F.lit(0)) == 0
    examples = materialize(
        ws.read("provider_calls")
        .filter(F.col("error").isNull())
        .groupBy(QUERY)
        .agg(
            F.min_by("ts", "call_id").alias("ts"),
            F.min_by(has_no_results, "call_id").alias(LABEL),
        )
    )
    is_train = F.col("ts") < timestamp_ntz_lit(train_until)
    model = FailureModel.train(examples.filter(is_train).drop("ts"), ws.path("model"))
    return model.score(examples.filter(~is_train).drop("ts"))
