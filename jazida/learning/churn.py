"""Customer churn prediction."""

from datetime import date
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from jazida.learning.metrics import report_metrics
from jazida.learning.snapshots import SCORING_DAY, build_training_and_scoring_sets
from jazida.marts.customers import read_purchases
from jazida.session import run_in_parallel
from jazida.sources.lakehouse import Lakehouse, TableSpec

CHURN_SCORES = TableSpec("gold", "cliente", "ml_churn")

_L2_PENALTY = 0.001
_TOLERANCE = 0.001
_DEFAULT_PROBABILITY = 0.5


def churn_scores(purchases: DataFrame, scoring_day: date) -> DataFrame:
    """Predict each customer's probability of no purchase in the horizon from ``scoring_day``.

    Uses logistic regression fitted by iteratively reweighted least squares, which needs few passes.
    If the training set is empty or has a single class, all customers get the same probability.
    """
    churned = col("next_purchases") == 0
    training_df, scoring_df = build_training_and_scoring_sets(purchases, scoring_day)
    training_df = training_df.withColumn("label", churned.cast("double"))
    churn_rate = training_df.agg(avg("label")).first()[0]
    if churn_rate in (None, 0, 1):
        predictions = scoring_df.withColumn(
            "prediction",
            lit(_DEFAULT_PROBABILITY if churn_rate is None else churn_rate),
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY, tol=_TOLERANCE
        )
        predictions = regression.fit(training_df).transform(scoring_df)
    return predictions.select(
        "cliente_id",
        churned.alias("churned"),
        col("prediction").alias("churn_probability"),
        "recency_days",
    )


def compute_holdout_auc(scores: DataFrame) -> dict[str, float]:
    """Compute ROC AUC for the model and for a baseline that ranks by days since last purchase."""

    def compute_auc(column: str) -> float:
        scores_and_labels = scores.select(
            col(column).cast("double"), col("churned").cast("double")
        )
        return BinaryClassificationEvaluator().evaluate(
            scores_and_labels.toDF("rawPrediction", "label")
        )

    auc_tasks = [
        partial(compute_auc, "churn_probability"),
        partial(compute_auc, "recency_days"),
    ]
    model_auc, baseline_auc = run_in_parallel(scores.sparkSession, auc_tasks)
    return {"auc": model_auc, "recency_baseline_auc": baseline_auc}


def churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    scoring_day: date = SCORING_DAY,
) -> DataFrame:
    """Train a churn model on earlier periods, store its scores and report holdout metrics."""
    lake = Lakehouse(spark, output_dir)
    scores = lake.store(
        CHURN_SCORES, churn_scores(read_purchases(spark, data_dir), scoring_day)
    )
    report_metrics(lake, CHURN_SCORES.name, compute_holdout_auc(scores))
    return scores.drop("recency_days")
