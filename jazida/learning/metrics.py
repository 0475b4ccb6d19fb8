"""Track holdout evaluation metrics for each model."""

import logging

from pyspark.sql.functions import current_timestamp, lit

from jazida.operators.frames import create_literal_df, make_struct
from jazida.sources.lakehouse import Lakehouse, TableSpec

log = logging.getLogger(__name__)

MODEL_METRICS = TableSpec("gold", "cliente", "ml_metricas")


def report_metrics(
    lake: Lakehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log a model's holdout metrics and append them to ``MODEL_METRICS``."""
    log.info("holdout metrics of %s: %s", model_name, metrics)
    rows = (
        make_struct(model=model_name, metric=name, value=lit(value).cast("double"))
        for name, value in metrics.items()
    )
    metrics_df = create_literal_df(lake.spark, rows).withColumn(
        "measured_at", current_timestamp()
    )
    lake.table(MODEL_METRICS).append(metrics_df)
