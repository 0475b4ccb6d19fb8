"""Customer value model: forecast each customer's spend over the next horizon."""

from datetime import date
from math import log

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
)

from jazida.learning.metrics import report_metrics
from jazida.learning.snapshots import (
    HORIZON_DAYS,
    SCORING_DAY,
    log_scale,
    build_training_and_scoring_sets,
)
from jazida.marts.customers import read_purchases
from jazida.sources.lakehouse import Lakehouse, TableSpec

SPEND_FORECASTS = TableSpec("gold", "cliente", "ml_valor")

_L2_PENALTY = 0.01

# Log of the largest amount a money column can hold. Capping predictions here keeps them finite.
_LOG_MAX_MONEY = log(1e16)


def spend_forecasts(purchases: DataFrame, scoring_day: date) -> DataFrame:
    """Predict each customer's spend over the horizon starting on ``scoring_day``.

    Fits a ridge regression on log spend in a single pass. If the training set is empty or its
    labels are constant, the forecast falls back to the previous period's spend.
    """
    previous_spend = col(f"last_{HORIZON_DAYS}d_spend")
    training_df, scoring_df = build_training_and_scoring_sets(purchases, scoring_day)
    training_df = training_df.withColumn("label", log_scale("next_spend"))
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored_df = scoring_df.withColumn("prediction", log_scale(previous_spend))
    else:
        scored_df = (
            GeneralizedLinearRegression(regParam=_L2_PENALTY)
            .fit(training_df)
            .transform(scoring_df)
        )
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(_LOG_MAX_MONEY))
    return scored_df.select(
        "cliente_id",
        previous_spend.alias("previous_spend"),
        col("next_spend").alias("actual_spend"),
        expm1(clipped_prediction).alias("predicted_spend"),
    )


def compute_holdout_rmse(forecasts: DataFrame) -> dict[str, float | None]:
    """Return the log-scale RMSE of the model and of two baselines."""
    log_actual = log_scale("actual_spend")

    def rmse(column: str) -> Column:
        return sqrt(avg((log_scale(column) - log_actual) ** 2))

    metrics_df = forecasts.agg(
        rmse("predicted_spend").alias("rmse"),
        rmse("previous_spend").alias("previous_spend_rmse"),
        stddev_pop(log_actual).alias("best_constant_rmse"),
    )
    return metrics_df.first().asDict()


def customer_value_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scoring_day: date = SCORING_DAY,
) -> DataFrame:
    """Train the customer spend model, store its forecasts and report holdout metrics."""
    lake = Lakehouse(spark, output_dir)
    purchases = read_purchases(spark, data_dir)
    forecasts = lake.store(SPEND_FORECASTS, spend_forecasts(purchases, scoring_day))
    report_metrics(lake, SPEND_FORECASTS.name, compute_holdout_rmse(forecasts))
    return forecasts
