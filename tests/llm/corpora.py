"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table
from wearline.sources.files import table_path

# Column names that operators use internally.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "item",
    "bucket",
    "count",
    "rate",
    "weight",
    "number",
    "line",
    "variant",
    "tokens",
    "start",
    "vector",
    "shard",
    "identity",
    "n",
    "_salt",
    "a.b",
    "lane",
    "prefix",
    "positives",
    "member",
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, spread across a few partitions."""
    return table(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(f"own {name}") for name in INTERNAL_COLUMN_NAMES})


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    """Write the corpus tables to ``folder`` as Parquet and return its path."""
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    return str(folder)


def run_corpus_sql(sql: str, folder: str, table_name: str) -> pa.Table:
    """Run a DuckDB query against one table in ``folder`` and return the result."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE {table_name} AS FROM '{table_path(folder, table_name)}'"
        )
        return conn.sql(sql).to_arrow_table()
