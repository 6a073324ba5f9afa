"""Test streaming jobs with out-of-order input, multiple micro-batches, a restart and a replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.plans import inputs, model
from riskloom.sources.csv_files import write_csv
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.rolling import MergeOnReadTable
from riskloom.sources.tables import read_table, stream_table, table_path
from riskloom.streaming.audit_monitor import AuditMonitor
from riskloom.streaming.customers import LiveProfiles, VelocityAlerts
from riskloom.streaming.decisions import LiveDecisions
from riskloom.streaming.ingest import LandingIngest
from riskloom.streaming.scoring import LiveScoring
from tests.support import (
    assert_same_rows,
    at,
    make_event_line,
    list_data_files,
    make_df,
    make_payment,
    collect_rows,
)

NUM_PARTS = 3


@pytest.fixture
def follow(spark, data_dir, tmp_path, monkeypatch):
    def run_with_restart(table_name, job_factory):
        table = pq.read_table(table_path(data_dir, table_name))
        shuffled_indices = random.Random(7).sample(
            range(table.num_rows), table.num_rows
        )
        landing_dir = Path(table_path(str(tmp_path / "landing [1]"), table_name))
        landing_dir.mkdir(parents=True)

        def land_and_run(job, parts):
            for part in parts:
                pq.write_table(
                    table.take(shuffled_indices[part::NUM_PARTS]),
                    landing_dir / f"{part}.parquet",
                )
            stream_df = stream_table(
                spark, str(landing_dir.parent), table_name, files_per_batch=1
            )
            job.start(stream_df).awaitTermination()
            return job

        job = job_factory()
        if hasattr(job, "apply"):
            original_apply = job.apply

            def fail_before_commit(batch_df, batch_id):
                original_apply(batch_df, batch_id)
                if batch_id == 1:
                    raise OSError("storage went away")

            monkeypatch.setattr(job, "apply", fail_before_commit)
            with pytest.raises(StreamingQueryException, match="storage went away"):
                land_and_run(job, [0, 1])
        else:
            land_and_run(job, [0, 1])
        return land_and_run(job_factory(), [2])

    return run_with_restart


def test_decisions_match_batch_result(spark, data_dir, plain, follow, out_dir):
    feature_store = inputs.feature_store(spark, data_dir)
    profiles_df = read_table(spark, data_dir, "customer_profiles")
    job = follow(
        "score_requests", lambda: LiveDecisions(feature_store, profiles_df, out_dir)
    )
    assert_same_rows(job.reconciled(), plain("stream_decisions"))
    rejected_count = sum(not row["accepted"] for row in plain("validate_requests"))
    assert job.records.quarantine.read().count() == rejected_count


def test_profiles_match_batch_result(spark, plain, follow, out_dir):
    job = follow(
        "raw_transactions", lambda: LiveProfiles(spark, out_dir, compact_every=2)
    )
    assert_same_rows(job.profiles(), plain("stream_customer_context"))

    dormant_profile = {"customer_id": "only in the snapshot", "tx_count_24h": 5}
    snapshot_df = make_df(spark, schemas.CUSTOMER_PROFILES, [dormant_profile])
    snapshot_df.write.parquet(table_path(out_dir, "customer_profiles"))
    profiles_df = inputs.profiles(spark, out_dir).select(*dormant_profile)
    assert_same_rows(
        profiles_df,
        [
            dormant_profile,
            *plain("stream_customer_context", ", ".join(dormant_profile)),
        ],
    )


def test_alerts_match_batch_result(spark, plain, follow, out_dir):
    job = follow(
        "raw_transactions", lambda: VelocityAlerts(spark, out_dir, compact_every=2)
    )
    assert_same_rows(job.alerts(), plain("stream_velocity_alerts"))


def test_late_batch_only_accesses_affected_date_partitions(spark, out_dir):
    midnight = {"days": 3, "hours": 12}
    history = [make_payment("t", at(days=day)) for day in range(30)]
    history += [make_payment("t", at(**midnight, seconds=-1))] * 9
    job = VelocityAlerts(spark, out_dir)
    job.apply(make_df(spark, schemas.TRANSACTIONS, history), 0)
    assert job.alerts().isEmpty()

    # Corrupt the other date partitions so that reading any of them would fail.
    files_before = list_data_files(out_dir)
    unrelated_files = [
        path
        for path in files_before
        if path.parts[-3] not in ("part=19735", "part=19736")
    ]
    for path in unrelated_files:
        path.write_text("torn")
    job.apply(
        make_df(
            spark,
            schemas.TRANSACTIONS,
            [make_payment("t", at(**midnight), amount=99.0)],
        ),
        1,
    )
    assert [tuple(row.values()) for row in collect_rows(job.alerts())] == [
        ("c", at(**midnight, minutes=-1), at(**midnight, minutes=1), 10, 99.0)
    ]
    assert (
        len(unrelated_files) == 28 and len(list_data_files(out_dir) ^ files_before) == 2
    )


def test_keyed_state_is_read_by_bucket_and_compacted(spark, out_dir):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    initial_df = spark.range(200, numPartitions=1).selectExpr("id", "1L AS total")
    table = MergeOnReadTable(
        spark, out_dir, initial_df.schema, "id", sum_by_id, compact_every=2
    )
    table.add(initial_df)
    files_before = list_data_files(out_dir)
    update_df = initial_df.filter("id = 7")
    for version in (1, 2, 2, 3, 4, 5, 6):
        assert len(table.near(update_df, before=version).inputFiles()) <= 2
        table.add(update_df, version)
    assert dict(table.read().collect()) == {**dict.fromkeys(range(200), 1), 7: 7}
    assert (
        len(files_before - list_data_files(out_dir)) == 1
        and len(list_data_files(out_dir)) == len(files_before) + 2
    )


def test_audit_summary_matches_batch_result(spark, plain, follow, out_dir):
    job = follow("audit_lines", lambda: AuditMonitor(spark, out_dir, compact_every=2))
    assert_same_rows(job.summary(), plain("stream_audit_monitor"))


def test_late_arriving_original_line_replaces_its_duplicate(spark, out_dir):
    # Synthetic audit lines.
    duplicate = (
        2,
        at().date(),
        make_event_line("e", at(hours=5), decision="escalate", latency_ms=1e15),
    )
    original = (1, at().date(), make_event_line("e", at(minutes=59), latency_ms=0.1))
    job = AuditMonitor(spark, out_dir)
    for batch_id, line in enumerate([duplicate, original, duplicate]):
        job.apply(make_df(spark, schemas.AUDIT_LINES, [line]), batch_id)
    assert [tuple(row.values()) for row in collect_rows(job.summary())] == [
        (at(), "triage", 1, 0, 0, 0.1)
    ]


def test_scores_match_batch_predictions(spark, data_dir, follow, out_dir):
    gold_df = inputs.card_gold(spark, data_dir)
    model.fit_and_save(gold_df, out_dir)
    scores_df = follow("card_rows", lambda: LiveScoring(spark, out_dir)).scores()
    baseline, _ = model.load_baseline(spark, out_dir)
    assert_same_rows(scores_df, baseline.predict(gold_df).select(*scores_df.columns))


def test_landed_files_are_loaded_exactly_once(
    spark, data_dir, plain, tmp_path, out_dir
):
    landing_dir = str(tmp_path / "landing")
    raw_df = read_table(spark, data_dir, "raw_transactions")
    in_first_batch = F.xxhash64("transaction_id") < 0
    for batch_df in (
        raw_df.filter(in_first_batch),
        raw_df.filter(~in_first_batch),
        raw_df.limit(0),
    ):
        write_csv(batch_df, landing_dir, mode="append")
        LandingIngest(Lakehouse.at(spark, out_dir)).start(
            landing_dir
        ).awaitTermination()
    bronze_df = LandingIngest(Lakehouse.at(spark, out_dir)).bronze()
    lineage_columns = ("ingestion_timestamp", "source_file")
    assert_same_rows(
        bronze_df.drop(*lineage_columns, "line_id"), plain("timed_transactions")
    )
    assert bronze_df.select(*lineage_columns).dropna().distinct().count() == 2
