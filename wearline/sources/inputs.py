"""Job input sources and incremental reads."""

import hashlib
import re
from collections.abc import Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from wearline.sources.files import FileSource, Schema
from wearline.sources.folders import Folder


class Location(Protocol):
    """A readable data source, such as a ``FileSource``, ``JdbcTable`` or connector."""

    def load(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the source as a DataFrame."""


Source = Location | DataFrame


class IncrementalBatch(NamedTuple):
    """All new rows, possibly with old ones unless ``are_all_new``, and a bookmark (``mark``)."""

    rows: DataFrame
    are_all_new: bool
    mark: str


def open_source(spark: SparkSession, source: Source, schema: Schema) -> DataFrame:
    """Load a source, or return it unchanged if it is already a DataFrame."""
    return source if isinstance(source, DataFrame) else source.load(spark, schema)


def read_incremental(
    spark: SparkSession, source: Source, schema: Schema, history: Sequence[str]
) -> IncrementalBatch:
    """Read the rows added since the source's last bookmark in ``history``.

    A bookmark fingerprints the paths, sizes and modification times of a ``FileSource``'s files.
    If changes were append-only, just the new files are read. Other changes and source types
    fall back to a full read.
    """
    # List files before opening the source so the bookmark never covers a file that was not read.
    files = Folder(spark, source.path).files() if isinstance(source, FileSource) else []
    df = open_source(spark, source, schema)
    if not files:
        return IncrementalBatch(df, False, "")

    def build_bookmark(cutoff: int) -> str:
        return f"{digest(source)}.{cutoff}.{digest([f for f in files if f.modified <= cutoff])}"

    high_watermark = max(file.modified for file in files)
    modified_at = col("_metadata.file_modification_time")
    is_new = modified_at <= timestamp_millis(lit(high_watermark))
    bookmarks = list(re.finditer(rf"{digest(source)}\.(\d+)\.\w+", " ".join(history)))
    are_all_new = bool(bookmarks) and bookmarks[-1][0] == build_bookmark(
        int(bookmarks[-1][1])
    )
    if are_all_new:
        is_new &= modified_at > timestamp_millis(lit(int(bookmarks[-1][1])))
    return IncrementalBatch(
        df.filter(is_new), are_all_new, build_bookmark(high_watermark)
    )


def digest(value: object) -> str:
    """Return a truncated SHA-256 hex digest of the value's ``repr``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
