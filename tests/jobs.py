"""Jobs whose full output can be checked against a reference SQL statement of the same name."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from riskloom import plain_sql
from riskloom.jobs import discover_table_jobs

_STATEMENTS = plain_sql.statements()
JOBS_WITH_REFERENCE_SQL: dict[str, Callable] = {
    name: job for name, job in discover_table_jobs().items() if name in _STATEMENTS
}


def run_jobs_concurrently(
    spark: SparkSession, data_dir: str, job_names: Iterable[str]
) -> dict[str, Future]:
    """Run jobs concurrently, which is much faster on small inputs, and return futures by job name."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(),
                JOBS_WITH_REFERENCE_SQL[name],
            )
            for name in job_names
        }
