"""Evaluation metrics for scores and predictions. Label 1 is fraud; all others are non-fraud."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide
from riskloom.operators.running import with_prefix_sums
from riskloom.sources.scratch import checkpoint_dataframe


def is_fraud() -> Column:
    """Check whether ``label`` is 1."""
    return F.col("label").eqNullSafe(1)


def confusion_counts(predicted: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``tn`` and ``fn`` aggregates, ignoring null predictions."""
    fraud = is_fraud()
    return [
        F.count_if(predicted & fraud).alias("tp"),
        F.count_if(predicted & ~fraud).alias("fp"),
        F.count_if(~predicted & ~fraud).alias("tn"),
        F.count_if(~predicted & fraud).alias("fn"),
    ]


def fraud_class_metrics() -> dict[str, Column]:
    """Compute fraud-class precision and recall from the confusion counts."""
    tp, fp, fn = map(F.col, ("tp", "fp", "fn"))
    return {
        "fraud_precision": safe_divide(tp, tp + fp),
        "fraud_recall": safe_divide(tp, tp + fn),
    }


def weighted_metrics() -> dict[str, Column]:
    """Compute precision, recall and F1 averaged over both classes, weighted by support."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))

    def weighted_avg(fraud_metric: Column, legitimate_metric: Column) -> Column:
        return safe_divide(
            (tp + fn) * fraud_metric + (tn + fp) * legitimate_metric, tp + fp + tn + fn
        )

    return {
        "precision_weighted": weighted_avg(
            safe_divide(tp, tp + fp), safe_divide(tn, tn + fn)
        ),
        "recall_weighted": weighted_avg(
            safe_divide(tp, tp + fn), safe_divide(tn, tn + fp)
        ),
        "f1_weighted": weighted_avg(
            safe_divide(2 * tp, 2 * tp + fp + fn), safe_divide(2 * tn, 2 * tn + fp + fn)
        ),
    }


def classification_metrics(df: DataFrame, predicted: Column) -> DataFrame:
    """Return one row of confusion counts, fraud-class metrics and weighted metrics."""
    counts = df.agg(*confusion_counts(predicted))
    return counts.withColumns({**fraud_class_metrics(), **weighted_metrics()})


def confusion_matrix(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Count rows by ``label``, ``prediction`` and any ``group_columns``."""
    keys = (*group_columns, "label", "prediction")
    return (
        predictions.groupBy(*keys).agg(F.count("*").alias("row_count")).orderBy(*keys)
    )


def ranking_metrics(df: DataFrame, score_column: str) -> DataFrame:
    """Return one row with the exact PR AUC and ROC AUC of a numeric score.

    Every distinct score is a point on the curves, with no binning. The precision-recall curve
    starts at the precision of its first point. The AUCs are null unless both classes are present.
    """
    points = df.groupBy((-F.col(score_column)).cast("double").alias("rank")).agg(
        F.count_if(is_fraud()).alias("frauds"), F.count_if(~is_fraud()).alias("others")
    )
    curve = with_prefix_sums(
        checkpoint_dataframe(points), [], "rank", ["frauds", "others"]
    )
    positives = F.col("frauds")
    negatives = F.col("others")
    prev_tp = F.col("frauds_before")
    prev_fp = F.col("others_before")
    precision = (prev_tp + positives) / (prev_tp + positives + prev_fp + negatives)
    prev_precision = F.coalesce(F.try_divide(prev_tp, prev_tp + prev_fp), precision)
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    has_both_classes = (total_positives > 0) & (total_negatives > 0)
    pr_auc = F.sum(positives * (prev_precision + precision) / 2) / total_positives
    roc_auc = (
        F.sum(negatives * (prev_tp + positives / 2)) / total_positives / total_negatives
    )
    return curve.agg(
        F.coalesce(total_positives + total_negatives, F.lit(0)).alias("row_count"),
        F.coalesce(total_positives, F.lit(0)).alias("fraud_count"),
        F.when(has_both_classes, pr_auc).alias("pr_auc"),
        F.when(has_both_classes, roc_auc).alias("roc_auc"),
    )


def evaluate_predictions(
    df: DataFrame, score_column: str, predicted: Column
) -> DataFrame:
    """Return one row with ``test_size`` and all metrics, scoring the input only once."""
    df = checkpoint_dataframe(
        df.select("label", score_column, predicted.alias("predicted"))
    )
    auc_metrics = ranking_metrics(df, score_column).first()
    return classification_metrics(df, F.col("predicted")).withColumns(
        {
            "test_size": F.lit(auc_metrics.row_count).cast("long"),
            "pr_auc": F.lit(auc_metrics.pr_auc).cast("double"),
            "roc_auc": F.lit(auc_metrics.roc_auc).cast("double"),
        }
    )


def threshold_sweep(
    df: DataFrame, score_column: str, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Compute review volume, precision and recall at each threshold in a single pass."""
    threshold_counts = []
    for threshold_pct in threshold_pcts:
        flagged = F.col(score_column) >= threshold_pct / 100
        threshold_counts.append(
            F.struct(
                F.lit(threshold_pct).alias("threshold_pct"),
                F.count_if(flagged).alias("flagged_rows"),
                F.count_if(flagged & is_fraud()).alias("flagged_frauds"),
            )
        )
    totals = df.agg(
        F.array(*threshold_counts).alias("steps"),
        F.count("*").alias("rows"),
        F.count_if(is_fraud()).alias("frauds"),
    )
    rates = {
        "flag_rate": safe_divide("flagged_rows", "rows"),
        "fraud_precision": safe_divide("flagged_frauds", "flagged_rows"),
        "fraud_recall": safe_divide("flagged_frauds", "frauds"),
    }
    metrics = totals.select(F.inline("steps"), "rows", "frauds").withColumns(rates)
    return metrics.drop("rows", "frauds")


def compare_predictions(df: DataFrame, predictions: dict[str, Column]) -> DataFrame:
    """Return each model's confusion counts and the number of frauds that only it detects."""

    def build_model_counts(name: str) -> Column:
        uniquely_detected = predictions[name] & is_fraud()
        for other in predictions.keys() - {name}:
            uniquely_detected &= ~predictions[other]
        return F.struct(
            F.lit(name).alias("model_version"),
            F.count("*").alias("test_size"),
            *confusion_counts(predictions[name]),
            F.count_if(uniquely_detected).alias("only_caught"),
        )

    counts = df.agg(F.array(*map(build_model_counts, predictions)).alias("outcomes"))
    metrics = counts.select(F.inline("outcomes")).withColumns(fraud_class_metrics())
    return metrics.select(*metrics.drop("only_caught").columns, "only_caught")
