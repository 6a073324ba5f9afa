from datetime import UTC, date, datetime, timedelta

import pytest

from riskloom import ReviewLimits, Rules, cli, schemas
from riskloom.jobs import discover_table_jobs
from riskloom.sources.csv_files import write_csv
from tests.support import (
    collect_column_by_key,
    make_event_line,
    make_df,
    make_payment,
    make_request,
    write_tables,
)


def parameters(job, **settings):
    return cli.build_job_parameters(discover_table_jobs()[job], settings)


def test_list_shows_every_job_with_description(capsys):
    cli.main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys()
        == discover_table_jobs().keys()
        >= {"analyze_requests", "stream_decisions"}
    )


def test_settings_are_parsed_into_typed_parameters():
    assert parameters("analyze_requests", velocity_limit="3", cache_lifetime="60") == {
        "rules": Rules(velocity_limit=3),
        "limits": ReviewLimits(cache_lifetime=timedelta(minutes=1)),
    }
    assert (
        "JSON"
        in parameters("hosted_review_calls", endpoint="x", max_tokens="9")[
            "limits"
        ].system_text
    )
    assert parameters("quality_gate", strict="true") == {"strict": True}
    assert parameters("retention_tiers", as_of="2030-01-01") == {
        "as_of": [date(2030, 1, 1)]
    }
    assert parameters("customer_profile_refresh", as_of="2024-03-01", out_dir="x") == {
        "as_of": datetime(2024, 3, 1, tzinfo=UTC),
        "out_dir": "x",
    }


@pytest.mark.parametrize(
    ("job", "settings", "complaint"),
    [
        ("fraud_rate", {"colour": "red"}, "does not take colour"),
        ("quality_gate", {"strict": "maybe"}, "cannot use 'maybe'"),
        ("hosted_review_calls", {}, "needs --set endpoint"),
        ("pseudonymize_transactions", {}, cli.SALT_VARIABLE),
    ],
)
def test_invalid_settings_raise_descriptive_errors(
    job, settings, complaint, monkeypatch
):
    monkeypatch.delenv(cli.SALT_VARIABLE, raising=False)
    with pytest.raises(ValueError, match=complaint):
        parameters(job, **settings)


@pytest.fixture
def tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    rows_by_table = {
        "score_requests": [make_request(1)],
        "raw_transactions": [make_payment("t")],
    }
    return write_tables(tmp_path / "in", **rows_by_table)


def test_run_applies_settings_and_saves_result(spark, tables, out_dir):
    cli.main(
        [
            "run",
            "check_amount",
            "--data",
            tables,
            "--set",
            "high_amount=9",
            "--save",
            out_dir,
        ]
    )
    assert collect_column_by_key(
        spark.read.parquet(out_dir), "verdict", by="request_id"
    ) == {1: "warn"}


def test_missing_table_exits_with_error_message(tables, out_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["replay-days", "--data", tables, "--out", out_dir])
    assert "gold.synthetic_features is missing" in capsys.readouterr().err


def test_replays_and_queries_gold_table(tables, out_dir, capsys):
    cli.main(["run", "transaction_gold_features", "--data", tables, "--out", out_dir])
    cli.main(["replay-days", "--data", tables, "--out", out_dir])
    cli.main(
        ["sql", "--out", out_dir, "SELECT amount + 1 FROM gold.synthetic_features"]
    )
    output = capsys.readouterr().out.replace(" ", "")
    assert "|2024-01-10|approve|1|0|0.0|" in output and "|21.0|" in output


def test_compacts_and_loads_audit_log(spark, tables, tmp_path, out_dir, capsys):
    day_dir = tmp_path / "log" / "2024" / "01" / "09"
    day_dir.mkdir(parents=True)
    (day_dir / "events.jsonl").write_text("a\nbc\na\n")
    cli.main(["compact-audit-log", "--log", str(tmp_path / "log"), "--out", out_dir])
    assert "|2024-01-08|1|3|2|4|" in capsys.readouterr().out.replace(" ", "")

    (day_dir / "more.jsonl").write_text(make_event_line())
    cli.main(["load-audit-log", "--log", str(tmp_path / "log"), "--out", out_dir])
    assert "|2024-01-09|1|" in capsys.readouterr().out.replace(" ", "")


def test_ingests_scores_and_archives_landing_data(
    spark, tables, tmp_path, out_dir, capsys
):
    landing_dir = str(tmp_path / "landing")
    write_csv(
        make_df(spark, schemas.TRANSACTIONS, [make_payment("t", label=1)]), landing_dir
    )
    cli.main(["ingest-stream", "--landing", landing_dir, "--out", out_dir])
    assert "|2024-01-10|1|1|20.0|" in capsys.readouterr().out.replace(" ", "")

    cli.main(["decide-bronze", "--data", tables, "--out", out_dir])
    cli.main(["archive", "--as-of", "2024-01-12", "--hot-days", "1", "--out", out_dir])
    output = capsys.readouterr().out.replace(" ", "")
    assert "|approve|1|1.0|" in output and "|archive|1|" in output
