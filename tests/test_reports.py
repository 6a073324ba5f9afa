from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

from riskloom.operators.reports import amount_stats_by_label, retention_tiers
from riskloom.plans import audit, reports
from tests.support import collect_column_by_key, make_df, collect_rows


def assert_within_rank_error(estimates, values):
    values = sorted(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values) + 1
        assert bisect_right(values, estimate) >= (quantile - 0.001) * len(values) - 1
        assert values[0] <= estimate <= values[-1]


def test_amount_quantiles_are_within_rank_error(spark, data_dir, plain):
    amounts = defaultdict(list)
    reference_queries = {
        "cards": "clean_card_rows",
        "transactions": "transaction_gold_features",
    }
    for table_name, query_name in reference_queries.items():
        for row in plain(query_name, "label, amount"):
            amounts[table_name, row["label"]].append(row["amount"])
    for row in collect_rows(reports.approx_amount_quantiles(spark, data_dir)):
        values = amounts.pop((row["gold_table"], row["label"]))
        assert row["row_count"] == len(values)
        assert_within_rank_error(
            {p / 100: row[f"p{p}_amount"] for p in (50, 90, 99)}, values
        )
    assert not amounts


def test_latency_quantiles_are_within_rank_error(spark, data_dir, plain):
    latencies = defaultdict(list)
    for event in plain("audit_log_ingest"):
        latencies[event["agent_name"], event["model_version"]].append(
            event["latency_ms"]
        )
    for row in collect_rows(audit.approx_latency_quantiles(spark, data_dir)):
        values = latencies.pop((row["agent_name"], row["model_version"]))
        assert (row["event_count"], row["max_ms"]) == (len(values), max(values))
        assert_within_rank_error(
            {p / 100: row[f"p{p}_ms"] for p in (50, 95, 99)}, values
        )
    assert not latencies


def test_distinct_counts_are_within_five_percent(spark, data_dir, plain):
    rows_by_period = defaultdict(list)
    for row in plain("transaction_gold_features"):
        rows_by_period["all"].append(row)
        rows_by_period[str(row["transaction_date"])].append(row)
    for actual in collect_rows(reports.approx_daily_cardinality(spark, data_dir)):
        rows = rows_by_period.pop(actual["period"])
        assert actual["row_count"] == len(rows)
        for entity in ("customer", "merchant", "device"):
            exact_count = len({row[f"{entity}_id"] for row in rows} - {None, "unknown"})
            assert abs(actual[f"{entity}s"] - exact_count) <= 0.05 * exact_count + 2
    assert not rows_by_period


def test_median_is_exact_for_odd_even_and_tied_groups(spark, either_weight):
    groups = {
        0: [9, 1, 2],
        1: [-4, 1, 2, 100],
        2: [7],
        3: [1, 5, 5, 5, 5, 9],
        None: [1, 1, 2, 2],
    }
    rows = [
        (label, float(amount))
        for label, amounts in groups.items()
        for amount in amounts
    ]
    stats_df = amount_stats_by_label(make_df(spark, "label int, amount double", rows))
    assert collect_column_by_key(stats_df, "median_amount", by="label") == {
        0: 2,
        1: 1.5,
        2: 7,
        3: 5,
        None: 1.5,
    }
    assert collect_column_by_key(stats_df, "std_amount", by="label")[2] is None


def test_tier_changes_the_day_after_retention_period_ends(spark):
    expected = {
        ("raw", date(2030, 12, 1)): "hot",
        ("raw", date(2030, 11, 30)): "archive",
        ("raw", None): "hot",
        ("audit", date(2024, 3, 1)): "retain",
        ("audit", date(2024, 2, 29)): "expired",
        ("cases", date(1999, 1, 1)): "retain",
    }
    records_df = make_df(spark, "data_kind string, record_date date", expected)
    tiers = retention_tiers(records_df, [date(2031, 3, 1)]).collect()
    assert {(row.data_kind, row.record_date): row.tier for row in tiers} == expected
