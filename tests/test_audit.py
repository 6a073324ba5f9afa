"""Audit log tests. All log lines, including the malformed ones, are synthetic."""

from collections import Counter
from datetime import date

import pytest

from riskloom import schemas
from riskloom.operators import audit
from riskloom.operators.quality import QualityError
from riskloom.plans import audit as audit_jobs
from riskloom.sources import layout
from riskloom.sources.dated import DatePartitionedTable
from riskloom.sources.lakehouse import MissingTableError
from tests.support import (
    assert_same_rows,
    at,
    collect_column_by_key,
    make_event_line,
    list_data_files,
    make_df,
    make_request,
    make_risky_request,
    collect_rows,
    session_settings,
    write_tables,
)

MONDAY = date(2024, 1, 8)
NEXT_MONDAY = date(2024, 1, 15)


def log(spark, lines, first_id=0, log_date=MONDAY):
    rows = [(n, log_date, line) for n, line in enumerate(lines, start=first_id)]
    return make_df(spark, schemas.AUDIT_LINES, rows)


def test_parse_lines_reports_violations_per_field(spark):
    expected = {
        make_event_line(
            risk_score=1, latency_ms=0, reasons=[], metadata=7, schema_version=[]
        ): [],
        make_event_line(decision=None, reasons=None, llm_used=None, trace_id=""): [],
        make_event_line(risk_score="x")[:-1] + ', "risk_score": 0.5}': [],
        make_event_line()[:-1] + ', "action": null}': ["action"],
        make_event_line(event_id=5): ["event_id"],
        make_event_line(timestamp="yesterday"): ["timestamp"],
        make_event_line(risk_score="0.5", latency_ms=True): [
            "risk_score",
            "latency_ms",
        ],
        make_event_line(risk_score=1.01, latency_ms=-1): ["risk_score", "latency_ms"],
        make_event_line(llm_used="true", prompt_hash={}): ["prompt_hash", "llm_used"],
        make_event_line(decision="Block", policy_result=["pass"]): [
            "decision",
            "policy_result",
        ],
        make_event_line(reasons="text"): ["reasons"],
        make_event_line(reasons=["text", 1]): ["reasons"],
        make_event_line(reasons=[None]): ["reasons"],
        make_event_line() + make_event_line(): ["json"],
        make_event_line()[:40]: ["json"],
        "": ["json"],
    }
    assert (
        collect_column_by_key(
            audit.parse_lines(log(spark, expected)), "violations", by="line"
        )
        == expected
    )


def test_deduplication_keeps_first_line_regardless_of_load_order(spark, out_dir):
    later_df = log(
        spark,
        [make_event_line(latency_ms=2), make_event_line(event_id="f"), "torn"],
        5,
        NEXT_MONDAY,
    )
    earlier_df = log(
        spark,
        [make_event_line(latency_ms=1, metadata={"a": [1]}, schema_version="1.1.0")],
    )
    audit_jobs.load_lines(later_df, out_dir)
    audit_jobs.load_lines(earlier_df, out_dir)
    files_before = list_data_files(out_dir)
    first, second = collect_rows(
        audit_jobs.load_lines(later_df.union(earlier_df), out_dir).orderBy("event_id")
    )
    assert list_data_files(out_dir) == files_before
    assert (first["line_id"], first["log_date"], first["latency_ms"]) == (
        0,
        MONDAY,
        1.0,
    )
    assert (first["metadata"], first["schema_version"]) == ('{"a":[1]}', "1.1.0")
    assert (second["dataset_source"], second["reasons"], second["llm_used"]) == (
        "live",
        [],
        False,
    )
    quarantined_df = layout.quarantined_audit_lines(spark, out_dir).read()
    assert collect_column_by_key(quarantined_df, "line", by="line_id") == {7: "torn"}


def test_trails_follow_stage_order_and_flag_missing_stages(spark):
    stages = {
        "early": [("triage", 0.29)],
        "cut short": [("triage", 0.3)],
        "unscored": [("triage", None)],
        "reversed": [("compliance", None), ("risk_scoring", 0.6), ("triage", 0.4)],
        "repeated": [("triage", 0.4), ("triage", 0.5), ("compliance", None)],
        "stranger": [
            ("auditor", 0.9),
            ("triage", 0.4),
            ("risk_scoring", 0.1),
            ("compliance", 0),
        ],
    }
    steps = [(trace, *step) for trace, steps in stages.items() for step in steps]
    lines = [
        make_event_line(
            str(n), at(seconds=n), trace_id=trace, agent_name=agent, risk_score=score
        )
        for n, (trace, agent, score) in enumerate(steps)
    ]
    trails_df = audit.build_audit_trails(
        audit.extract_valid_events(audit.parse_lines(log(spark, lines)))
    )
    trails = {row["trace_id"]: row for row in collect_rows(trails_df)}
    assert {trace for trace, row in trails.items() if row["complete"]} == {
        "early",
        "reversed",
    }
    assert trails["unscored"]["complete"] is False
    assert trails["reversed"]["agents"] == ["triage", "risk_scoring", "compliance"]
    assert [trails[trace]["risk_score"] for trace in list(stages)[3:]] == [
        0.6,
        0.5,
        0.9,
    ]


@pytest.fixture
def daily(tmp_path):
    def write_daily_log(folder, text, root="log"):
        path = tmp_path / root / folder / "events.jsonl"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
        return str(tmp_path / root)

    return write_daily_log


def count_stored_lines(weekly_log):
    return Counter(
        (row["log_date"].day, row["line"]) for row in collect_rows(weekly_log.read())
    )


def test_compaction_preserves_all_lines_and_rewrites_only_changed_weeks(
    spark, daily, out_dir
):
    daily("2024/01/08", '{"a": "é"}\n\n {"torn\nsame\nsame\n')
    daily("2024/01/14", "same")
    root = daily("year=2024/month=01/day=15/batch=x", "next\n")
    weekly_log = layout.weekly_audit_log(spark, out_dir)
    assert audit_jobs.compact_audit_log(root, weekly_log) == [
        "2024-01-08",
        "2024-01-15",
    ]
    assert audit_jobs.compact_audit_log(root, weekly_log) == []
    summary = sorted(map(tuple, audit_jobs.weekly_summary(weekly_log).collect()))
    assert summary == [(MONDAY, 2, 6, 4, 30), (NEXT_MONDAY, 1, 1, 1, 4)]

    counts_before = count_stored_lines(weekly_log)
    daily("2024/01/14", "same\nlate\n")
    assert audit_jobs.compact_audit_log(root, weekly_log) == ["2024-01-08"]
    assert count_stored_lines(weekly_log) == counts_before + Counter([(14, "late")])

    root_after_expiry = daily("2024/01/09", "later still\n", root="what is left")
    assert audit_jobs.compact_audit_log(root_after_expiry, weekly_log) == ["2024-01-08"]
    assert count_stored_lines(weekly_log) == counts_before + Counter(
        [(14, "late"), (9, "later still")]
    )


def test_week_is_recompacted_after_failed_row_count_check(
    spark, daily, out_dir, monkeypatch
):
    root = daily("2024/01/08", "one\ntwo\n")
    weekly_log = layout.weekly_audit_log(spark, out_dir)
    overwrite = DatePartitionedTable.overwrite_dates
    with monkeypatch.context() as patch, pytest.raises(
        QualityError, match="2024-01-08"
    ):
        patch.setattr(
            DatePartitionedTable,
            "overwrite_dates",
            lambda table, df: overwrite(table, df.limit(1)),
        )
        audit_jobs.compact_audit_log(root, weekly_log)
    assert weekly_log.done_dates() == {}
    assert audit_jobs.compact_audit_log(root, weekly_log) == ["2024-01-08"]
    assert count_stored_lines(weekly_log) == Counter([(8, "one"), (8, "two")])


def test_compaction_preserves_byte_order_mark(spark, daily, out_dir):
    daily("2024/01/08", "\ufeffab\nab\n")
    daily("2024/01/09", "\ufeffunterminated")
    weekly_log = layout.weekly_audit_log(spark, out_dir)
    audit_jobs.compact_audit_log(daily("2024/01/10", "plain\n"), weekly_log)
    lines = [(8, "\ufeffab"), (8, "ab"), (9, "\ufeffunterminated"), (10, "plain")]
    assert count_stored_lines(weekly_log) == Counter(lines)


def fail(*arguments):
    raise OSError("storage went away")


def test_incremental_load_of_daily_files_preserves_line_numbers(
    spark, daily, out_dir, monkeypatch
):
    def load_events():
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            events = audit_jobs.load_daily_folders(spark, root, out_dir).collect()
        return sorted((row.event_id, row.log_date.day, row.line_no) for row in events)

    initial_text = f"\ufeff{make_event_line('a')}\n\ntorn\n{make_event_line('a')}\n{make_event_line('b')}\n"
    daily("2024/01/08", initial_text)
    root = daily("2024/01/09", f"{make_event_line('c')}\n{make_event_line('d')}")
    assert load_events() == [("a", 8, 1), ("b", 8, 5), ("c", 9, 1), ("d", 9, 2)]

    daily("2024/01/08", initial_text + make_event_line("c"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, "overwrite_dates", fail)
        load_events()
    with pytest.raises(MissingTableError, match="was stopped"):
        audit_jobs.audit_trail(spark, out_dir)
    assert load_events() == [("a", 8, 1), ("b", 8, 5), ("c", 8, 6), ("d", 9, 2)]

    files_before = list_data_files(out_dir)
    assert len(load_events()) == 4 and list_data_files(out_dir) == files_before
    assert audit_jobs.audit_trail(spark, out_dir).first().agents == ["triage"] * 4
    quarantined_df = layout.quarantined_audit_lines(spark, out_dir).read()
    assert collect_column_by_key(quarantined_df, "line", by="line_no") == {
        2: "",
        3: "torn",
    }
    assert quarantined_df.first().source_file.endswith("2024/01/08/events.jsonl")


def test_reports_fall_back_to_source_after_failed_or_stale_load(
    spark, tmp_path, monkeypatch
):
    def write_lines(count):
        texts = (make_event_line(str(n), trace_id=str(n)) for n in range(count))
        lines = [
            {"line_id": n, "log_date": MONDAY, "line": text}
            for n, text in enumerate(texts)
        ]
        return write_tables(tmp_path, audit_lines=lines)

    input_dir = write_lines(1)
    (tmp_path / "audit_events").mkdir()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, "overwrite_dates", fail)
        audit_jobs.audit_log_ingest(spark, input_dir, input_dir)
    assert audit_jobs.audit_trail(spark, input_dir).count() == 1
    audit_jobs.audit_log_ingest(spark, input_dir, input_dir)
    assert audit_jobs.audit_trail(spark, write_lines(2)).count() == 2


def test_final_decisions_are_reconstructed_from_audit_log_only(
    spark, tmp_path, out_dir
):
    requests = [
        make_request(1, trace_id="retried"),
        make_request(2, trace_id="retried", amount=6000.0),
        make_risky_request(3, at(days=1)),
        make_request(4, amount=-1.0),
    ]
    input_dir = write_tables(tmp_path / "in", score_requests=requests)
    decisions = collect_rows(
        audit_jobs.final_decision_audit(spark, input_dir, out_dir).orderBy("request_id")
    )
    assert [
        (row["decision"], row["agents"], len(row["reasons"])) for row in decisions
    ] == [
        (decision, [*audit.AGENTS[:stage_count], "orchestrator"], stage_count)
        for decision, stage_count in (("approve", 1), ("flag", 3), ("escalate", 4))
    ]
    assert [row["event_time"] for row in decisions] == [at(), at(), at(days=1)]

    log_files = list_data_files(f"{out_dir}/final_audit/audit_log")
    text = "".join(path.read_text() for path in log_files)
    assert (
        text.count("\n") == 11
        and "customer_id" not in text
        and '"device_id"' not in text
    )
    assert_same_rows(
        audit_jobs.final_decision_audit(spark, input_dir, out_dir), decisions
    )
    assert list_data_files(f"{out_dir}/final_audit/audit_log") == log_files
