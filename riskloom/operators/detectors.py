"""Detectors for four attack patterns. They run on gold transactions and never use labels."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import safe_divide, split_fixed_point
from riskloom.functions.policies import device_policy, geo_policy
from riskloom.functions.times import to_micros, period_start
from riskloom.operators.frames import union_all
from riskloom.operators.history import (
    CUSTOMER_KEY,
    is_identified_customer,
    to_timeline,
    with_timeline_history,
)
from riskloom.operators.running import (
    EVENT_TIME_COL,
    MIN,
    SUM,
    as_of,
    interval_events,
    with_trailing_sums,
)
from riskloom.operators.skew import broadcast_if_small, heavy_keys, lookup_join
from riskloom.sources.scratch import checkpoint_dataframe

BURST_WINDOW = timedelta(seconds=120)
BURST_SIZE = 10

# Detects customer keys too large for one task. Callers can pass their own to reuse a known result.
SkewProbe = Callable[[DataFrame, Sequence[str]], Column | None]


def _aggregate_by_period(
    df: DataFrame, keys: list[str], period: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by key and tumbling window, adding the ``first`` and ``last`` event times.

    ``previous`` is the key's last event time before the period. The number of periods per key is
    bounded by the time range, regardless of row count.
    """
    period_stats = df.groupBy(*keys, period_start(F.col(EVENT_TIME_COL), period)).agg(
        F.min(EVENT_TIME_COL).alias("first"),
        F.max(EVENT_TIME_COL).alias("last"),
        *agg_exprs
    )
    key_window = Window.partitionBy(*keys).orderBy("first")
    return period_stats.withColumn("previous", F.lag("last").over(key_window))


def card_testing(
    transactions: DataFrame,
    max_amount: float = 2.0,
    window: timedelta = timedelta(minutes=5),
    min_charges: int = 5,
    min_merchants: int = 3,
    find_heavy: SkewProbe = heavy_keys,
) -> DataFrame:
    """Return small charges whose trailing ``window`` meets the charge and merchant thresholds.

    A merchant is counted for ``window`` after each small charge. Clipping these intervals to remove
    overlaps turns the distinct count into a running sum, which avoids storing a set per row.
    """
    amount = F.col("amount")
    small_charges = to_timeline(transactions).filter(
        (amount > 0) & (amount <= max_amount)
    )
    window_micros = to_micros(window)
    merchant_periods = _aggregate_by_period(
        small_charges.dropna(subset="merchant_id"),
        [*CUSTOMER_KEY, "merchant_id"],
        window,
    )
    interval_start = F.greatest("first", F.col("previous") + window_micros)
    events = [
        interval_events(
            small_charges,
            CUSTOMER_KEY,
            F.col(EVENT_TIME_COL),
            F.col(EVENT_TIME_COL) + window_micros,
            {"probe_count": F.lit(1)},
        ),
        interval_events(
            merchant_periods,
            CUSTOMER_KEY,
            interval_start,
            F.col("last") + window_micros,
            {"merchant_count": F.lit(1)},
        ),
    ]
    with_counts = as_of(
        small_charges,
        union_all(events),
        CUSTOMER_KEY,
        SUM,
        find_heavy(small_charges, CUSTOMER_KEY),
    )
    meets_thresholds = (F.col("probe_count") >= min_charges) & (
        F.col("merchant_count") >= min_merchants
    )
    return (
        with_counts.fillna(0, ["merchant_count"])
        .filter(meets_thresholds)
        .drop(EVENT_TIME_COL)
    )


def account_takeover(
    transactions: DataFrame,
    min_amount: float = 500.0,
    window: timedelta = timedelta(hours=1),
    min_purchases: int = 2,
    find_heavy: SkewProbe = heavy_keys,
) -> DataFrame:
    """Return repeat large purchases from a new country and a new device within ``window``."""
    timeline = to_timeline(transactions)
    is_skewed = find_heavy(timeline, CUSTOMER_KEY)
    is_new_country_and_device = (geo_policy().verdict() == "fail") & (
        device_policy().verdict() == "fail"
    )
    candidates = (
        with_timeline_history(timeline, is_skewed)
        .filter(is_new_country_and_device & (F.col("amount") >= min_amount))
        .select(*timeline.columns)
    )
    if is_skewed is not None:
        # Skewed and non-skewed keys are read separately; checkpoint to avoid recomputing history.
        candidates = checkpoint_dataframe(candidates)
    fixed_point, overflow = split_fixed_point(F.col("amount"))
    sum_exprs = {
        "suspect_count": F.lit(1),
        "_exact": fixed_point,
        "_outsized": overflow,
    }
    return (
        with_trailing_sums(candidates, CUSTOMER_KEY, window, sum_exprs, is_skewed)
        .filter(F.col("suspect_count") >= min_purchases)
        .withColumn(
            "suspect_amount", F.col("_exact").cast("double") + F.col("_outsized")
        )
        .drop(EVENT_TIME_COL, "_exact", "_outsized")
    )


def detect_velocity_hits(
    transactions: DataFrame,
    window: timedelta = BURST_WINDOW,
    min_count: int = BURST_SIZE,
    find_heavy: SkewProbe = heavy_keys,
) -> DataFrame:
    """Return rows where ``burst_count``, the customer's count in ``window``, reaches ``min_count``."""
    timeline = to_timeline(transactions)
    with_counts = with_trailing_sums(
        timeline,
        CUSTOMER_KEY,
        window,
        {"burst_count": F.lit(1)},
        find_heavy(timeline, CUSTOMER_KEY),
    )
    return with_counts.filter(F.col("burst_count") >= min_count).drop(EVENT_TIME_COL)


def detect_velocity_bursts(
    transactions: DataFrame,
    window: timedelta = BURST_WINDOW,
    min_count: int = BURST_SIZE,
) -> DataFrame:
    """Sessionise velocity hits into one alert per burst, splitting on gaps of at least ``window``."""
    period_stats = _aggregate_by_period(
        to_timeline(detect_velocity_hits(transactions, window, min_count)),
        [*CUSTOMER_KEY],
        window,
        F.count("*").alias("hits"),
        F.max("burst_count").alias("peak"),
    )
    is_new_burst = F.col("first") - F.col("previous") >= to_micros(window)
    burst_id = F.count_if(is_new_burst).over(
        Window.partitionBy(*CUSTOMER_KEY).orderBy("first")
    )
    return (
        period_stats.withColumn("burst", burst_id)
        .groupBy(*CUSTOMER_KEY, "burst")
        .agg(
            F.timestamp_micros(F.min("first")).alias("first_hit"),
            F.timestamp_micros(F.max("last")).alias("last_hit"),
            F.sum("hits").alias("hit_count"),
            F.max("peak").alias("peak_count"),
        )
        .drop("burst")
    )


def refund_abuse(
    transactions: DataFrame, min_charges: int = 10, max_refund_ratio: float = 0.5
) -> DataFrame:
    """Return merchants with at least ``min_charges`` charges that exceed ``max_refund_ratio``."""
    amount = F.col("amount")
    charge_count = F.count_if(amount > 0)
    refund_count = F.count_if(amount < 0)
    merchant_stats = (
        transactions.dropna(subset="merchant_id")
        .groupBy("merchant_id")
        .agg(
            charge_count.alias("charge_count"),
            refund_count.alias("refund_count"),
            safe_divide(refund_count, charge_count).alias("refund_ratio"),
            F.sum(F.greatest(amount, F.lit(0.0))).alias("charged_amount"),
            F.sum(F.greatest(-amount, F.lit(0.0))).alias("refunded_amount"),
        )
    )
    return merchant_stats.filter(
        (F.col("charge_count") >= min_charges)
        & (F.col("refund_ratio") > max_refund_ratio)
    )


def matched_refunds(
    transactions: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Left join each refund to the latest prior charge with the same customer, merchant and amount."""
    join_keys = ("customer_id", "merchant_id", "_size")
    columns = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        "transaction_timestamp",
    )
    payments = transactions.select(*columns)
    matchable = to_timeline(payments.dropna(subset="merchant_id"))
    matchable = matchable.withColumn("_size", F.abs("amount"))
    # Shift charges forward one microsecond so equal timestamps do not match. Negating the time
    # makes MIN select the latest charge, with ties broken by the smallest ID.
    charge = F.struct(
        (-F.col(EVENT_TIME_COL)).alias("recency"),
        "transaction_id",
        "transaction_timestamp",
    )
    charges = matchable.filter("amount > 0").select(
        *join_keys,
        (F.col(EVENT_TIME_COL) + 1).alias(EVENT_TIME_COL),
        charge.alias("charge")
    )
    joined = as_of(
        matchable.filter("amount < 0"),
        charges,
        join_keys,
        MIN,
        heavy_keys(matchable, join_keys),
    )
    unmatchable = payments.filter("amount < 0").filter(
        ~is_identified_customer() | F.isnull("merchant_id")
    )
    charge_age = F.col(EVENT_TIME_COL) - F.unix_micros("charge.transaction_timestamp")
    matched_charge = F.when(charge_age <= to_micros(lookback), F.col("charge"))
    return union_all([joined, unmatchable]).select(
        F.col("transaction_id").alias("refund_id"),
        "customer_id",
        "merchant_id",
        "amount",
        F.col("transaction_timestamp").alias("refund_time"),
        matched_charge["transaction_id"].alias("charge_id"),
        matched_charge["transaction_timestamp"].alias("charge_time"),
    )


def evaluate_detectors(transactions: DataFrame) -> DataFrame:
    """Compute each detector's precision and recall over rows with a ``scenario_type``.

    The input is checkpointed and checked for customer skew once, then shared by all four detectors.
    """
    transactions = checkpoint_dataframe(transactions.drop("transaction_id"))
    is_skewed = heavy_keys(to_timeline(transactions), CUSTOMER_KEY)
    detector_kwargs = {"find_heavy": lambda df, keys: is_skewed}
    flagged_merchants = broadcast_if_small(
        refund_abuse(transactions).select("merchant_id")
    )
    detections = {
        "card_testing": card_testing(transactions, **detector_kwargs),
        "account_takeover": account_takeover(transactions, **detector_kwargs),
        "velocity_attack": detect_velocity_hits(transactions, **detector_kwargs),
        "merchant_fraud": lookup_join(
            transactions, flagged_merchants, ["merchant_id"], "left_semi"
        ),
    }
    ground_truth = F.col("scenario_type")
    hit_counts = (
        flagged_df.agg(
            F.count(ground_truth).alias("flagged_rows"),
            F.count_if(ground_truth == name).alias("true_hits"),
        ).withColumn("scenario_type", F.lit(name))
        for name, flagged_df in detections.items()
    )
    by_scenario = transactions.filter(ground_truth.isin(*detections)).groupBy(
        "scenario_type"
    )
    counts = union_all(
        [*hit_counts, by_scenario.agg(F.count("*").alias("scenario_rows"))]
    ).fillna(0)
    totals = counts.groupBy("scenario_type").agg(
        *(
            F.sum(name).alias(name)
            for name in ("flagged_rows", "scenario_rows", "true_hits")
        )
    )
    return totals.withColumns(
        {
            "detector_precision": safe_divide("true_hits", "flagged_rows"),
            "detector_recall": safe_divide("true_hits", "scenario_rows"),
        }
    )
