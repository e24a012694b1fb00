"""Test helpers for building inputs, injecting faults, inspecting queries and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline import schemas
from wearline.sources.files import table_path
from wearline.sources.folders import Folder
from wearline.sources.stored import StoredTable


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at(target: StoredTable, after: bool = False) -> Iterator[None]:
    """Simulate a crash once data is written to ``target``, just before or after the commit."""
    create_marker = Folder.create_empty

    def crash_on_commit(folder: Folder, name: str) -> None:
        is_target = folder.path.startswith(f"{target.path}/") and "+source+" not in name
        if after or not is_target:
            create_marker(folder, name)
        if is_target:
            raise SimulatedCrash("on purpose")

    with patch.object(Folder, "create_empty", crash_on_commit):
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that reads fail, preserving their sizes and timestamps."""

    def overwrite(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            overwrite(path, content)


def get_parquet_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet part file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Collect the ids of the Spark jobs triggered inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def passes_over(spark: SparkSession) -> Iterator[Callable[[str | Path], int]]:
    """Yield a function that counts the block's Spark actions that scanned a given directory."""
    scans = []

    def track_input_files(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            scans.append(
                (target if isinstance(target, DataFrame) else target._df).inputFiles()
            )
            return action(target, *args, **kwargs)

        return wrapper

    actions = [
        (type(spark.range(0)), name)
        for name in ("collect", "count", "isEmpty", "toArrow")
    ]
    with ExitStack() as stack:
        for cls, name in [*actions, (DataFrameWriter, "parquet")]:
            stack.enter_context(
                patch.object(cls, name, track_input_files(getattr(cls, name)))
            )
        yield lambda folder: sum(
            any(f"{folder}/" in file for file in files) for files in scans
        )


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``df.explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Run the query and count the rows its file scans output after statistics-based skipping."""

    def sum_scan_rows(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_scan_rows(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a JVM-backed DataFrame from rows, keeping NaN distinct from null."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_rows(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of a fleet table to a Parquet file. Omitted columns are null."""
    schema = pq.read_schema(
        table_path(f"{os.environ['TEST_DATA_DIR']}/sf0.001", table_name)
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all fleet tables to ``folder``. Omitted tables are empty."""
    for name in schemas.TABLES:
        write_rows(Path(table_path(str(folder), name)), name, tables.get(name, []))
    return str(folder)


def load_rows(folder: str, table_name: str) -> list[dict]:
    """Read a fleet table as a list of dicts."""
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the fleet tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in filter(sql.__contains__, schemas.TABLES):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{table_path(folder, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(
    rows: DataFrame | pa.Table | pd.DataFrame | Iterable[Sequence],
) -> list[tuple]:
    """Convert tabular data to a list of tuples. NaN in a pandas DataFrame is treated as null."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pd.DataFrame):
        rows = pa.Table.from_pandas(rows, preserve_index=False)
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables are equal as multisets of rows, within a floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, (float, int)):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=1e-9, abs_tol=tolerance
            )
        return left == right

    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame matches a DuckDB query's column names, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
