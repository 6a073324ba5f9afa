import pytest

from riskloom.operators.quality import QualityError
from riskloom.plans import nightly
from riskloom.sources import files
from riskloom.sources.csv_files import write_csv
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import read_table
from tests.support import card, list_data_files, make_payment, write_tables


@pytest.fixture
def run(spark, tmp_path, out_dir):
    cards = [card(float(n), fraud=int(n % 4 == 0), v14=-n % 4 - 6.0) for n in range(40)]
    input_dir = write_tables(
        tmp_path / "in",
        card_rows=[*cards, card(v1=None)],
        raw_transactions=[
            make_payment("a", label=1),
            make_payment("b"),
            make_payment("untimed", None, label=1),
        ],
        model_runs=[
            {
                "model_version": "old",
                "dataset": "d",
                "split": "test",
                "evaluated_at": "0",
            }
        ],
    )
    csv_dirs = {
        name: str(tmp_path / name) for name in ("card_rows", "raw_transactions")
    }
    for name, csv_dir in csv_dirs.items():
        write_csv(read_table(spark, input_dir, name), csv_dir)

    def run_pipeline(min_card_rows=0):
        return nightly.run_nightly(
            Lakehouse.at(spark, out_dir),
            *csv_dirs.values(),
            read_table(spark, input_dir, "feature_loads"),
            "2024-02-01",
            read_table(spark, input_dir, "model_runs"),
            min_card_rows,
        )

    return run_pipeline


def test_failed_quality_check_stops_downstream_steps(run, out_dir):
    with pytest.raises(QualityError):
        run(min_card_rows=41)
    assert not list_data_files(out_dir)


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(
    spark, run, out_dir, monkeypatch
):
    original_mark = files.mark

    def fail_on_baseline_marker(spark, folder, marker):
        if marker == "baseline":
            raise OSError("storage went away")
        original_mark(spark, folder, marker)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "mark", fail_on_baseline_marker)
        run()
    completed_files = list_data_files(f"{out_dir}/gold") | list_data_files(
        f"{out_dir}/silver"
    )
    assert completed_files and not list_data_files(f"{out_dir}/results")

    assert sorted(map(tuple, run().collect())) == [
        ("bronze.creditcard_transactions", 41, 10),
        ("bronze.synthetic_transactions", 3, 2),
        ("gold.cc_features", 40, 10),
        ("gold.synthetic_features", 2, 1),
        ("metrics.model_eval", 2, None),
        ("results.agent_decisions", 42, 11),
        ("silver.creditcard_cleaned", 40, 10),
    ]
    assert completed_files <= list_data_files(out_dir)

    Lakehouse(spark, out_dir, prefix="later_").attach()
    for name, row_count, _ in run().collect():
        assert spark.sql(f"SELECT count(*) FROM later_{name}").first()[0] == row_count
