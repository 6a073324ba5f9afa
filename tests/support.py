"""Helpers for building test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import plain_sql, schemas
from riskloom.sources.tables import INPUT_TABLES, table_path

START = datetime(2024, 1, 10, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp at the given offset from 2024-01-10 12:00 UTC."""
    return START + timedelta(**offset)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: list[Mapping]) -> str:
    """Write all input tables and return their folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def make_payment(
    transaction_id: str, time: datetime | str | None = START, **overrides
) -> dict:
    """Build a synthetic raw transaction from defaults and field overrides."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "c",
        "merchant_id": "m",
        "amount": 20.0,
        "currency": "EUR",
        "country": "DE",
        "channel": "pos",
        "device_id": "d",
        "timestamp": time.isoformat() if isinstance(time, datetime) else time,
        "label": 0,
        "scenario_type": "legitimate",
        "dataset_source": "synthetic",
        **overrides,
    }


def make_request(request_id: int, received_at: datetime = START, **overrides) -> dict:
    """Build a synthetic scoring request from valid defaults and field overrides."""
    payment = make_payment(f"t{request_id}", None)
    return {
        **payment,
        "request_id": request_id,
        "received_at": received_at,
        **overrides,
    }


def make_risky_request(
    request_id: int, received_at: datetime = START, **overrides
) -> dict:
    """Build a request whose amount and features trigger an investigation."""
    high_risk_fields = {"amount": 6000.0, "features": {"V14": -6.0, "V17": -6.0}}
    return make_request(request_id, received_at, **{**high_risk_fields, **overrides})


def make_reply(reply_id: int, transaction_id: str, response: str | None) -> dict:
    """Build a synthetic LLM reply record."""
    keys = {"reply_id": reply_id, "transaction_id": transaction_id}
    return {**keys, "replied_at": START, "response": response}


def card(
    time: float = 0.0, amount: float | None = 1.0, fraud: int = 0, **components
) -> dict:
    """Build a synthetic raw card row with optional component overrides."""
    defaults = dict.fromkeys(schemas.COMPONENTS, 0.5)
    return {"time": time, **defaults, **components, "amount": amount, "class": fraud}


def make_event_line(event_id="e", time: datetime = START, **fields) -> str:
    """Build a synthetic audit log line from minimal valid defaults and any extra fields."""
    defaults = {
        "trace_id": "r",
        "transaction_id": "t",
        "agent_name": "triage",
        "action": "evaluate",
    }
    return json.dumps(
        {"event_id": event_id, **defaults, "timestamp": time.isoformat(), **fields}
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[Mapping]) -> list[dict]:
    """Collect a result as dicts, normalizing timestamps to timezone-aware UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [{name: _to_utc(value) for name, value in row.items()} for row in result]


def collect_column_by_key(result: DataFrame, column: str, by: str) -> dict:
    """Collect ``column`` into a dict keyed by the ``by`` column, which must be unique."""
    rows = collect_rows(result)
    values_by_key = {row[by]: row[column] for row in rows}
    assert len(values_by_key) == len(rows), f"{by} is not unique"
    return values_by_key


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows in any order, with a 1e-9 float tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatched = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        ]
        assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)


def list_data_files(folder: str | Path) -> set[Path]:
    """Return a table's data files. File names change on every rewrite."""
    return set(Path(folder).rglob("part-*"))


def get_final_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("\n+- == Initial Plan ==")[0] or plan


def shuffles(result: DataFrame) -> list[tuple[str, int]]:
    """Run a query and return the schema and row count of each shuffle."""
    return [
        (
            node.schema().catalogString(),
            node.metrics().apply("shuffleRecordsWritten").value(),
        )
        for node in _get_executed_nodes(result)
        if node.nodeName() == "Exchange"
    ]


def scans(result: DataFrame) -> list[tuple[str, int]]:
    """Run a query and return the root path and row count of each file scan."""
    return [
        (
            node.relation().location().rootPaths().head().toString(),
            node.metrics().apply("numOutputRows").value(),
        )
        for node in _get_executed_nodes(result)
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]


def _get_executed_nodes(result: DataFrame) -> list:
    fresh_df = result.select("*")
    fresh_df.collect()
    nodes = [fresh_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
    return nodes


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they are unset, not restored to prior values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


class ReferenceSqlRunner:
    """Runs the reference SQL statements in DuckDB against a folder of input tables."""

    def __init__(self, data_dir: str, *extra_sql_dirs: Path):
        self.statements = plain_sql.statements(*extra_sql_dirs)
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            self._database.read_parquet(table_path(data_dir, name)).create_view(name)

    def __call__(self, name: str, columns: str = "*") -> list[dict]:
        """Return the rows of the named statement or input table."""
        source = f"({self.statements[name]})" if name in self.statements else name
        return collect_rows(
            self._database.sql(f"SELECT {columns} FROM {source}").to_arrow_table()
        )


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _rounded_repr(value) -> str:
    if isinstance(value, list):
        return str([_rounded_repr(item) for item in value])
    if isinstance(value, float):
        return f"{round(value, 7) + 0.0:.6g}"
    return repr(value)


def _sort_key(row: Mapping) -> list[str]:
    return [
        _rounded_repr(row[name])
        for name in sorted(row, key=lambda name: _column_sort_key(name, row[name]))
    ]


def _column_sort_key(name: str, value) -> tuple[bool, str]:
    return isinstance(value, float | list), name


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
