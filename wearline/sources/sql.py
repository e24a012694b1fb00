"""Execution of user-supplied SQL over named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a ``SELECT`` that references the given tables and named ``:parameters``.

    Table names are bound for this query only, so the session catalog is not modified.
    """
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    body = query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} ({body}\n)", dict(parameters or {}), **tables)
