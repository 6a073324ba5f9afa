"""Discovery of jobs that run on a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    analysis,
    audit,
    cards,
    cases,
    deliveries,
    detectors,
    history,
    model,
    quality,
    replay,
    reports,
    requests,
    review,
    rule_quality,
    stores,
    transactions,
)
from riskloom.streaming import audit_monitor, customers, decisions, scoring

_JOB_MODULES = (
    cards,
    transactions,
    deliveries,
    quality,
    reports,
    requests,
    analysis,
    review,
    replay,
    history,
    detectors,
    stores,
    model,
    rule_quality,
    audit,
    cases,
    decisions,
    customers,
    audit_monitor,
    scoring,
)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` job functions, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
