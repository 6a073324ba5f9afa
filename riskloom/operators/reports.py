"""Summary reports over the gold tables and replay results."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide, round_half_up, rounded_ratio
from riskloom.operators.history import is_identified_customer
from riskloom.operators.metrics import confusion_counts, fraud_class_metrics, is_fraud
from riskloom.operators.running import with_prefix_sums
from riskloom.operators.skew import broadcast_if_small, lookup_join
from riskloom.sources.scratch import checkpoint_dataframe
from riskloom.vocabulary import ADVERSE_DECISIONS, DECISIONS, POLICY_VERDICT_COLUMNS

RAW_HOT_DAYS = 90
AUDIT_RETENTION_YEARS = 7

# Quantile rank error is at most 1/10000; distinct count error averages 0.8%.
_QUANTILE_ACCURACY = 10_000
_SKETCH_BITS = 14


def _count(name: str) -> Column:
    return F.count("*").alias(name)


def _fraud_count(name: str) -> Column:
    return F.count_if(is_fraud()).alias(name)


def fraud_rate(gold_df: DataFrame, source: str) -> DataFrame:
    """Return a single row with the transaction counts and fraud rate for a source."""
    source_df = gold_df.filter(F.col("dataset_source") == source)
    return source_df.agg(
        _count("total_transactions"), _fraud_count("fraud_count")
    ).withColumns(
        {
            "legit_count": F.col("total_transactions") - F.col("fraud_count"),
            "fraud_rate": rounded_ratio("fraud_count", "total_transactions", 6),
        }
    )


def amount_stats_by_label(gold_df: DataFrame) -> DataFrame:
    """Compute the row count and amount statistics per label, including an exact median.

    Spark's exact percentile holds all of a group's values in one task's memory. To avoid that,
    the median is derived from cumulative counts of the distinct amounts.
    """
    amount = F.col("amount")
    frequency = F.col("rows")
    label_count = F.col("cnt")
    amount_counts_df = checkpoint_dataframe(
        gold_df.groupBy(F.struct("label").alias("class"), amount).agg(_count("rows"))
    )
    label_stats_df = amount_counts_df.groupBy("class").agg(
        F.sum(frequency).alias("cnt"),
        (F.sum(frequency * amount) / F.sum(frequency)).alias("mean"),
    )
    cumulative_df = with_prefix_sums(amount_counts_df, ["class"], "amount", ["rows"])
    variance = F.try_divide(
        F.sum(frequency * (amount - F.col("mean")) ** 2), label_count - 1
    )
    lower_median = F.max(F.when(F.col("rows_before") < label_count / 2, amount))
    upper_median = F.max(F.when(F.col("rows_before") <= label_count / 2, amount))
    stat_exprs = {
        "min_amount": F.min(amount),
        "avg_amount": F.first("mean"),
        "max_amount": F.max(amount),
        "std_amount": F.sqrt(variance),
        "median_amount": (lower_median + upper_median) / 2,
    }
    return (
        lookup_join(cumulative_df, broadcast_if_small(label_stats_df), ["class"])
        .groupBy("class.label", label_count)
        .agg(*(round_half_up(expr, 2).alias(name) for name, expr in stat_exprs.items()))
    )


def hourly_fraud(gold_df: DataFrame) -> DataFrame:
    """Compute transaction volume and fraud rate by hour of day."""
    hourly_df = gold_df.groupBy("hour_of_day").agg(
        _count("total_tx"), _fraud_count("fraud_tx")
    )
    rates_df = hourly_df.withColumn(
        "fraud_rate", rounded_ratio("fraud_tx", "total_tx", 6)
    )
    return rates_df.orderBy("hour_of_day")


def daily_volume(df: DataFrame) -> DataFrame:
    """Compute transaction volume and fraud count by date."""
    daily_df = df.groupBy("transaction_date").agg(
        _count("total_tx"), _fraud_count("fraud_tx")
    )
    return daily_df.orderBy("transaction_date")


def label_summary(df: DataFrame) -> DataFrame:
    """Compute feature means and the date range per label for a silver or gold table."""
    return df.groupBy("label").agg(
        _count("cnt"),
        round_half_up(F.avg("amount"), 2).alias("avg_amount"),
        round_half_up(F.avg("normalised_amount"), 4).alias("avg_norm_amount"),
        round_half_up(F.avg("log_amount"), 4).alias("avg_log_amount"),
        round_half_up(F.avg("hour_of_day"), 1).alias("avg_hour"),
        F.min("transaction_date").alias("min_date"),
        F.max("transaction_date").alias("max_date"),
    )


def scenario_summary(gold_df: DataFrame) -> DataFrame:
    """Compute the row count and amount statistics by scenario and label."""
    summary_df = gold_df.groupBy("scenario_type", "label").agg(
        _count("cnt"),
        round_half_up(F.avg("amount"), 2).alias("avg_amount"),
        round_half_up(F.min("amount"), 2).alias("min_amount"),
        round_half_up(F.max("amount"), 2).alias("max_amount"),
    )
    return summary_df.orderBy("scenario_type", "label")


def model_history(runs_df: DataFrame) -> DataFrame:
    """Return the evaluation metrics for each model run, most recent first."""
    newest_first = F.col("evaluated_at").desc()
    return runs_df.select(
        "model_version",
        "dataset",
        "pr_auc",
        "roc_auc",
        "fraud_precision",
        "fraud_recall",
        "f1_weighted",
        *("tp", "fp", "tn", "fn"),
        "evaluated_at",
        F.rank().over(Window.orderBy(newest_first)).alias("recency_rank"),
    ).orderBy(newest_first)


def decision_share(results_df: DataFrame) -> DataFrame:
    """Compute the count and share of each decision, most frequent first."""
    counts_df = results_df.groupBy("decision").agg(_count("cnt"))
    share = rounded_ratio("cnt", F.sum("cnt").over(Window.partitionBy()), 4)
    return counts_df.withColumn("pct", share).orderBy(F.desc("cnt"))


def scenario_accuracy(results_df: DataFrame) -> DataFrame:
    """Compute decision accuracy on synthetic rows by scenario, lowest first.

    Only blocked fraud and approved legitimate payments count as correct, not flags or escalations.
    """
    decision = F.col("decision")
    label = F.col("label")
    is_correct = ((decision == "block") & (label == 1)) | (
        (decision == "approve") & (label == 0)
    )
    return (
        results_df.filter(F.col("dataset_source") == "synthetic")
        .groupBy("scenario_type")
        .agg(_count("total"), F.count_if(is_correct).alias("correct"))
        .withColumn("accuracy", rounded_ratio("correct", "total", 4))
        .orderBy("accuracy")
    )


def replay_summary(results_df: DataFrame) -> DataFrame:
    """Compute the row count, mean latency and LLM call count by source and decision."""
    summary_df = results_df.groupBy("dataset_source", "decision").agg(
        _count("cnt"),
        round_half_up(F.avg("latency_ms"), 2).alias("avg_latency_ms"),
        F.count_if("llm_used").alias("llm_calls"),
    )
    return summary_df.orderBy("dataset_source", F.desc("cnt"))


def decision_metrics(results_df: DataFrame) -> DataFrame:
    """Compute accuracy, precision and recall on labelled results by source.

    Error rows are counted separately.
    """
    has_decision = F.col("decision").isin(*DECISIONS)
    predicted_fraud = F.when(has_decision, F.col("decision").isin(*ADVERSE_DECISIONS))
    correct = F.col("tp") + F.col("tn")
    incorrect = F.col("fp") + F.col("fn")
    return (
        results_df.filter(F.col("label").isin(0, 1))
        .groupBy("dataset_source")
        .agg(
            F.count_if(~has_decision).alias("error_rows"),
            *confusion_counts(predicted_fraud),
        )
        .withColumns(
            {
                "accuracy": safe_divide(correct, correct + incorrect),
                **fraud_class_metrics(),
            }
        )
    )


def daily_decisions(results_df: DataFrame) -> DataFrame:
    """Compute the row count, fraud count and mean risk score by date and decision."""
    return results_df.groupBy("transaction_date", "decision").agg(
        _count("row_count"),
        _fraud_count("fraud_count"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def policy_backtest(assessed_df: DataFrame) -> DataFrame:
    """Compute the fraud rate and early approval count by policy and verdict."""
    verdict_counts_df = (
        assessed_df.filter(F.col("label").isin(0, 1))
        .groupBy(
            *(
                F.col(column).alias(name)
                for name, column in POLICY_VERDICT_COLUMNS.items()
            )
        )
        .agg(
            _count("row_count"),
            _fraud_count("fraud_count"),
            F.count_if("early_approve").alias("early_approved"),
        )
    )
    count_cols = ["row_count", "fraud_count", "early_approved"]
    return (
        verdict_counts_df.unpivot(
            count_cols, list(POLICY_VERDICT_COLUMNS), "policy_name", "verdict"
        )
        .groupBy("policy_name", "verdict")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("fraud_count").alias("fraud_count"),
            safe_divide(F.sum("fraud_count"), F.sum("row_count")).alias("fraud_rate"),
            F.sum("early_approved").alias("early_approved"),
        )
    )


def approximate_quantiles(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return aggregate expressions that estimate the named quantiles from one mergeable sketch."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def daily_cardinality(gold_df: DataFrame) -> DataFrame:
    """Estimate distinct customers, merchants and devices per date and overall (period ``all``).

    The overall estimate merges the daily HyperLogLog sketches, so the input is scanned once.
    """
    id_exprs = {
        "customers": F.when(is_identified_customer(), F.col("customer_id")),
        "merchants": F.col("merchant_id"),
        "devices": F.col("device_id"),
    }
    daily_df = gold_df.groupBy(
        F.col("transaction_date").cast("string").alias("period")
    ).agg(
        _count("row_count"),
        *(
            F.hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
            for name, expr in id_exprs.items()
        ),
    )
    overall_df = daily_df.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in id_exprs),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in id_exprs}
    return daily_df.unionByName(overall_df).withColumns(estimates)


def retention_tiers(records_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Count rows by ``data_kind`` and ``record_date`` and assign a storage tier per as-of date.

    Raw data is hot for 90 days and then due for archival, audit data expires after seven years,
    and all other kinds are retained indefinitely.
    """
    data_kind = F.col("data_kind")
    record_date = F.col("record_date")
    as_of = F.col("as_of")
    audit_cutoff = F.add_months(as_of, -12 * AUDIT_RETENTION_YEARS)
    tier = (
        F.when(
            (data_kind == "raw") & (F.datediff(as_of, record_date) > RAW_HOT_DAYS),
            "archive",
        )
        .when(data_kind == "raw", "hot")
        .when((data_kind == "audit") & (record_date < audit_cutoff), "expired")
        .otherwise("retain")
    )
    counts_df = records_df.groupBy(data_kind, record_date).agg(_count("row_count"))
    as_of_df = counts_df.withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
    return as_of_df.select(
        as_of, data_kind, record_date, tier.alias("tier"), "row_count"
    )
