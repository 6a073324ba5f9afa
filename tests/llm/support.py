"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke li mo nu ra si to ve zu"
) -> str:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a documents DataFrame from tuples, which may omit trailing columns."""
    return make_df(spark, TABLE_SCHEMAS["documents"], rows).coalesce(2)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in column_names.split()})


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables, leaving unspecified ones empty, and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return bool(re.search("EvalPython|InArrow|InPandas", get_physical_plan(df)))
