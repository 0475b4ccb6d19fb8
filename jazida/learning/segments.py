"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    datediff,
    expm1,
    lit,
    stddev_pop,
    xxhash64,
)

from jazida.clock import RUN_DATE
from jazida.functions.money import sum_money
from jazida.learning.snapshots import log_scale, with_feature_vector
from jazida.marts.customers import read_purchases
from jazida.sources.lakehouse import Lakehouse, TableSpec
from jazida.sources.workspace import materialize

SEGMENT_CENTRES = TableSpec("gold", "cliente", "ml_segmentos")
SEGMENT_MEMBERS = TableSpec("gold", "cliente", "ml_segmentos_clientes")
SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "purchases", "spend")

# Restart k-means until the within-cluster variance is at most this fraction of the total.
GOOD_FIT_THRESHOLD = 0.33
MAX_STARTS = 5

_MAX_ITERATIONS = 60
_TOLERANCE = 0.01


def compute_rfm(purchases: DataFrame, run_date: date) -> DataFrame:
    """Compute recency in days, purchase count and total spend per customer as of ``run_date``."""
    return (
        purchases.filter(col("data_pedido") <= run_date)
        .groupBy("cliente_id")
        .agg(
            datediff(lit(run_date), F.max("data_pedido")).alias("recency_days"),
            count("*").alias("purchases"),
            sum_money("valor_total").alias("spend"),
        )
    )


def with_segments(customers: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Cluster on standardized log-scaled RFM features and number segments by ascending spend."""
    log_features = [log_scale(name) for name in RFM_COLUMNS]
    moment_aggs = array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    count_aggs = count("*"), approx_count_distinct(xxhash64(*log_features))
    row_count, distinct_count, means, stddevs = customers.agg(
        *count_aggs, *moment_aggs
    ).first()
    segments = min(segments, distinct_count)
    if segments < 2:
        return customers.withColumn("segment", lit(0))
    standardized = {
        f"{name}_score": (value - mean) / (stddev or 1.0)
        for name, value, mean, stddev in zip(RFM_COLUMNS, log_features, means, stddevs)
    }
    features_df = with_feature_vector(customers, standardized)
    total_sum_of_squares = row_count * sum(map(bool, stddevs))

    # One initialization step per segment finds enough centres even on very small datasets.
    k_means = KMeans(
        k=segments, initSteps=segments, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    models = []
    for seed in range(MAX_STARTS):
        models.append(k_means.setSeed(seed).fit(features_df))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * total_sum_of_squares:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centres = [tuple(reversed(centre)) for centre in best_model.clusterCenters()]
    segment_by_cluster = lit([sorted(centres).index(centre) for centre in centres])
    segment = segment_by_cluster[col("prediction")].alias("segment")
    return best_model.transform(features_df).select(*customers.columns, segment)


def compute_segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and its centre in original units (days, purchases and BRL)."""
    centre_cols = (expm1(avg(log_scale(name))).alias(name) for name in RFM_COLUMNS)
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *centre_cols)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend, and store assignments and centres."""
    lake = Lakehouse(spark, output_dir)
    customers = materialize(compute_rfm(read_purchases(spark, data_dir), run_date))
    segmented = lake.store(SEGMENT_MEMBERS, with_segments(customers, segments))
    lake.table(SEGMENT_CENTRES).replace(compute_segment_centres(segmented))
    return segmented
