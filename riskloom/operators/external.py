"""Apply a user-supplied row-wise scorer, such as a client for a deployed service."""

import json
import math
import time
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom import schemas
from riskloom.operators.arrow_rows import python_rows
from riskloom.vocabulary import REQUEST_FAILED_EVENT, API_ERROR_EVENT, UNKNOWN

# A scorer takes a row and returns "decision" and optionally "risk_score", "risk_level",
# "llm_used" and "reasons". It may also reject the row with {"refusal": message}, or raise.
Scorer = Callable[[Mapping], Mapping]

CONCURRENCY = 4

_OUTCOME_FIELDS = (
    "decision",
    "risk_score",
    "risk_level",
    "llm_used",
    "reasons",
    "latency_ms",
)


def score_externally(rows: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one result per row, calling ``scorer`` sequentially within each task.

    Each call is timed, and rejections and exceptions are recorded as that row's result. Every
    action on the returned DataFrame reruns the scorer, so write it out before querying it.
    """
    arrow_schema = to_arrow_schema(schemas.REPLAY_RESULTS)

    def to_utf8_safe_str(value: object) -> str:
        return str(value).encode(errors="replace").decode()

    def build_error_result(decision: str, reason: object) -> tuple:
        return decision, 0.0, UNKNOWN, False, to_utf8_safe_str(reason)

    def score_row(row: Mapping) -> tuple:
        try:
            response = scorer(row)
            if "refusal" in response:
                return build_error_result(
                    API_ERROR_EVENT, response["refusal"] or "Refused"
                )
            return (
                to_utf8_safe_str(response.get("decision", "error")),
                float(response.get("risk_score", 0.0)),
                to_utf8_safe_str(response.get("risk_level", UNKNOWN)),
                bool(response.get("llm_used", False)),
                (
                    json.dumps(reasons)
                    if (reasons := list(response.get("reasons", ())))
                    else "[]"
                ),
            )
        except Exception as error:
            return build_error_result(
                REQUEST_FAILED_EVENT, f"{type(error).__name__}: {error}"
            )

    def score_with_latency(row: Mapping) -> tuple:
        start_time = time.perf_counter()
        return *score_row(row), (time.perf_counter() - start_time) * 1000

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            null_cols = {
                field.name: pa.nulls(len(batch), field.type) for field in arrow_schema
            }
            input_cols = dict(zip(batch.schema.names, batch.columns))
            result_cols = dict(
                zip(_OUTCOME_FIELDS, zip(*map(score_with_latency, python_rows(batch))))
            )
            yield pa.RecordBatch.from_pydict(
                null_cols | input_cols | result_cols, arrow_schema
            )

    return rows.mapInArrow(score_batches, schemas.REPLAY_RESULTS)


def amount_limit_scorer(limit: float = 5000.0) -> Scorer:
    """Return a minimal scorer that flags amounts above ``limit``, for testing the harness."""

    def score(row: Mapping) -> Mapping:
        amount = row["amount"]
        if amount is None or not math.isfinite(amount):
            raise ValueError(f"amount is {amount}")
        if amount < 0:
            return {"refusal": "amount must not be negative"}
        if amount > limit:
            reasons = [f"Amount above {limit:.2f}"]
            return {
                "decision": "flag",
                "risk_score": 0.3,
                "risk_level": "medium",
                "reasons": reasons,
            }
        return {"decision": "approve", "risk_score": 0.0, "risk_level": "low"}

    return score
