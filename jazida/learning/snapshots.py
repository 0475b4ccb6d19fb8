"""Training data: point-in-time customer snapshots with purchase history features and labels."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    sequence,
    when,
)

from jazida.functions.money import sum_money
from jazida.sources.workspace import materialize

# The models are scored on the latest date whose outcomes are fully observed by the run date.
SCORING_DAY = date(2026, 6, 1)
HORIZON_DAYS = 90

_LOOKBACK_DAYS = (30, HORIZON_DAYS, 180)


def log_scale(value: Column | str) -> Column:
    """Return ``ln(1 + x)``, clipping negative inputs to zero."""
    return log1p(greatest(value, lit(0)))


def with_feature_vector(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Assemble the named expressions into a Spark ML ``features`` vector column."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(df.withColumns(features)).drop(*features)


def build_customer_snapshots(purchases: DataFrame, last_day: date) -> DataFrame:
    """Aggregate past and future purchases for each customer and ``as_of`` date.

    Snapshot dates step back from ``last_day`` one horizon at a time, as far as there are purchases.
    Each snapshot includes only customers with an earlier purchase. Only the two ``next_`` columns
    use purchases made on or after ``as_of``.
    """
    max_steps = ceil(datediff(lit(last_day), "data_pedido") / HORIZON_DAYS).cast("int")
    steps_back = explode(sequence(lit(0), greatest(max_steps, lit(0))))
    age_days = datediff("as_of", "data_pedido")
    is_past = age_days > 0
    in_horizon = age_days.between(1 - HORIZON_DAYS, 0)
    periods = {"all": is_past, "next": in_horizon}
    periods |= {f"last_{days}d": age_days.between(1, days) for days in _LOOKBACK_DAYS}
    return (
        purchases.withColumn("steps", steps_back)
        .withColumn("as_of", date_sub(lit(last_day), col("steps") * HORIZON_DAYS))
        .filter(is_past | in_horizon)
        .groupBy("cliente_id", "as_of")
        .agg(
            F.min(when(is_past, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            *(
                count_if(in_period).alias(f"{name}_purchases")
                for name, in_period in periods.items()
            ),
            *(
                sum_money("valor_total", in_period).alias(f"{name}_spend")
                for name, in_period in periods.items()
            ),
        )
        .filter("all_purchases > 0")
    )


def build_training_and_scoring_sets(
    purchases: DataFrame, scoring_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring snapshots, each with a ``features`` column.

    The training set holds all snapshots whose horizon ends by ``scoring_day``. The scoring set
    holds the snapshots taken on that day.
    """
    snapshots = materialize(build_customer_snapshots(purchases, scoring_day))
    history_columns = snapshots.drop(
        "cliente_id", "as_of", "next_purchases", "next_spend"
    ).columns
    purchase_rate = col("all_purchases") / (col("tenure_days") + _LOOKBACK_DAYS[0])
    features = {f"log_{name}": log_scale(name) for name in history_columns} | {
        "purchases_due": log_scale(purchase_rate * HORIZON_DAYS),
        "purchases_missed": log_scale(purchase_rate * col("recency_days")),
    }
    features_df = with_feature_vector(snapshots, features)
    return features_df.filter(col("as_of") < scoring_day), features_df.filter(
        col("as_of") == scoring_day
    )
