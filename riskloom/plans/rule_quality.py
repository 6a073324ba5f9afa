"""Evaluate how well the risk rules alone separate card fraud from legitimate payments."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import metrics
from riskloom.operators.decisions import with_risk
from riskloom.plans import inputs
from riskloom.plans.model import build_run_record, seed_metrics_history
from riskloom.settings import DEFAULT_RULES, Rules
from riskloom.sources.lakehouse import MODEL_METRICS, Lakehouse
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.sources.tables import read_table


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact PR AUC and ROC AUC of the risk score."""
    return metrics.ranking_metrics(_score_card_gold(spark, data_dir), "risk_score")


def classification_metrics(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the risk score's confusion matrix, precision, recall and F1 at the flag threshold."""
    is_flagged = F.col("risk_score") >= rules.flag_from
    return metrics.classification_metrics(_score_card_gold(spark, data_dir), is_flagged)


def threshold_sweep(spark: SparkSession, data_dir: str, step: int = 5) -> DataFrame:
    """Compute review volume, precision and recall every ``step`` percent, for threshold tuning."""
    return metrics.threshold_sweep(
        _score_card_gold(spark, data_dir), "risk_score", range(0, 101, step)
    )


def metrics_history_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    evaluated_at: datetime = datetime(2024, 2, 1, 2, tzinfo=UTC),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Append an evaluation of the risk score, with its ``threshold``, to the metrics history.

    Returns the full history, in which earlier runs have a null threshold.
    """
    lake = Lakehouse.at(spark, out_dir)
    seed_metrics_history(lake, read_table(spark, data_dir, "model_runs"))
    is_flagged = F.col("risk_score") >= rules.flag_from
    scored_df = checkpoint_dataframe(
        _score_card_gold(spark, data_dir).select("risk_score", "label")
    )
    run_metrics = metrics.evaluate_predictions(scored_df, "risk_score", is_flagged)
    run_df = build_run_record(run_metrics, "rules-v1", "all", 0, evaluated_at)
    run_df = run_df.withColumn("threshold", F.lit(float(rules.flag_from)))
    lake.add_run(MODEL_METRICS, run_df, f"rules-{evaluated_at:%Y%m%dT%H%M%S}")
    return lake.read_runs(MODEL_METRICS).select(*run_df.columns)


def _score_card_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_risk(inputs.card_gold(spark, data_dir))
