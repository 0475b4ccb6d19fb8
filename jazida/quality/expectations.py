"""Data quality expectations for daily order loads, learned from historical loads.

A single scan aggregates each load into a few metrics. A metric's baseline is the median of its
recent values, and its spread is their median absolute deviation (MAD). Both are robust to outliers,
so one bad load does not widen the bounds for the next.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    unix_date,
    when,
)

from jazida.clock import RUN_DATE
from jazida.domain import AMOUNT_RANGE, ORDER_STATUSES
from jazida.functions.dates import utc_date
from jazida.functions.labels import first_matching_label
from jazida.functions.text import normalize_code
from jazida.operators.frames import explode_structs, make_struct
from jazida.quality.gates import report_failures
from jazida.quality.rules import PASS, WARN
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.raw import read_table
from jazida.sources.workspace import materialize

LOAD_EXPECTATIONS = TableSpec("gold", "qualidade", "expectativas_cargas")

HISTORY_DAYS = 84
MIN_HISTORY = 7
MAX_ROBUST_Z_SCORE = 5.0
LEARNING = "LEARNING"

_NULLABLE_COLUMNS = (
    "cliente_id",
    "data_pedido",
    "valor_total",
    "status",
    "vendedor_id",
    "canal_venda",
)
_AMOUNT_QUANTILES = {"amount_p05": 0.05, "amount_p50": 0.5, "amount_p95": 0.95}
_QUANTILE_ACCURACY = 1_000

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Minimum spread as a fraction of the expected value, so very stable metrics can still vary.
_MIN_RELATIVE_SPREAD = 0.02


def compute_load_metrics(orders: DataFrame, run_date: date) -> DataFrame:
    """Return the ``observed`` value and row count (``rows``) for each load date and metric.

    Days with no load between the first load and ``run_date`` get a row count of zero.
    """
    load_date = utc_date("extraido_em")
    amount = col("valor_total")
    rate_conditions = {
        f"null_rate_{name}": isnull(name) for name in _NULLABLE_COLUMNS
    } | {
        "unknown_status_rate": ~normalize_code("status").isin(*ORDER_STATUSES),
        "amount_out_of_range_rate": ~amount.between(*AMOUNT_RANGE),
        "future_date_rate": col("data_pedido") > load_date,
    }
    quantiles = percentile_approx(
        amount, list(_AMOUNT_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    loads = materialize(
        orders.groupBy(unix_date(load_date).alias("day")).agg(
            count("*").alias("rows"),
            *(
                (count_if(cond) / count("*")).alias(name)
                for name, cond in rate_conditions.items()
            ),
            *(quantiles[i].alias(name) for i, name in enumerate(_AMOUNT_QUANTILES)),
        )
    )
    last_day = greatest(F.max("day"), unix_date(lit(run_date)))
    date_spine = loads.agg(explode(sequence(F.min("day"), last_day)).alias("day"))
    metrics = [
        make_struct(
            metric="row_count", kind="count", observed=col("rows").cast("double")
        ),
        *(
            make_struct(metric=name, kind="rate", observed=col(name))
            for name in rate_conditions
        ),
        *(
            make_struct(metric=name, kind="amount", observed=col(name))
            for name in _AMOUNT_QUANTILES
        ),
    ]
    filled = date_spine.join(loads, "day", "left").fillna({"rows": 0})
    unpivoted = filled.select(
        date_from_unix_date("day").alias("load_date"), "rows", explode_structs(metrics)
    )
    return unpivoted.dropna(subset="observed")


def detect_load_anomalies(
    metrics: DataFrame, tolerated_spreads: float = MAX_ROBUST_Z_SCORE
) -> DataFrame:
    """Compute each metric's bounds from earlier loads and flag values outside them.

    Row counts are compared only with the same weekday. The spread is never smaller than the
    sampling error for a load of that size.
    """
    kind = col("kind")
    observed = col("observed")
    expected = col("expected")
    weekday = when(kind == "count", F.weekday("load_date"))
    window = Window.partitionBy("metric", weekday).orderBy(unix_date("load_date"))
    history = collect_list(observed).over(window.rangeBetween(-HISTORY_DAYS, -1))
    inverse_count = try_divide(lit(1), "rows")
    sampling_error = (
        when(kind == "count", sqrt(expected + 1))
        .when(
            kind == "rate",
            sqrt((expected * (1 - expected) + inverse_count) * inverse_count),
        )
        .otherwise(F.abs(expected) * sqrt(inverse_count))
    )
    scaled_mad = _MAD_TO_SIGMA * _median(
        transform("history", lambda x: F.abs(x - expected))
    )
    spread = greatest(
        scaled_mad, sampling_error, _MIN_RELATIVE_SPREAD * F.abs(expected)
    )
    margin = tolerated_spreads * spread
    lower_bound = greatest(
        expected - margin, when(expected.isNotNull() & (kind != "amount"), 0.0)
    )
    is_anomaly = ~observed.between(col("lower_bound"), col("upper_bound"))
    return (
        metrics.withColumn("history", history)
        .withColumn(
            "expected", when(size("history") >= MIN_HISTORY, _median(col("history")))
        )
        .withColumns({"lower_bound": lower_bound, "upper_bound": expected + margin})
        .withColumn(
            "status",
            first_matching_label({LEARNING: expected.isNull(), WARN: is_anomaly}, PASS),
        )
        .drop("rows", "kind", "history")
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    midpoint = (size(values) - 1) / 2
    lower_index = floor(midpoint).cast("int")
    upper_index = ceil(midpoint).cast("int")
    return (get(sorted_values, lower_index) + get(sorted_values, upper_index)) / 2


def learned_quality_expectations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    tolerated_spreads: float = MAX_ROBUST_Z_SCORE,
) -> DataFrame:
    """Learn baselines for order load volume, null rates and amounts, and warn on anomalies."""
    metrics = compute_load_metrics(
        read_table(spark, data_dir, "pedidos_vendas"), run_date
    )
    results = detect_load_anomalies(metrics, tolerated_spreads)
    stored = Lakehouse(spark, output_dir).store(LOAD_EXPECTATIONS, results)
    anomaly_count = stored.filter(col("status") == WARN).count()
    report_failures("load metrics outside their learned bounds", anomaly_count, WARN)
    return stored
