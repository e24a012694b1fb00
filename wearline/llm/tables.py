"""Helpers for reading corpus tables and managing operators' intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    ifnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from wearline.functions.missing import named
from wearline.operators.skew import IS_COPY, SALT, salt_hot_keys
from wearline.session import RELEASE_SHUFFLES, new_intermediate_path, switched_on
from wearline.sources.files import table_path


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a corpus directory."""
    return spark.read.parquet(table_path(corpus_dir, table_name))


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so that it is computed once and survives executor loss.

    Shuffle files are released as soon as the write completes, so a job's peak disk usage is that of
    its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_intermediate_path(spark)
    with switched_on(spark, RELEASE_SHUFFLES):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns)).alias("row")


def unpack_row(df: DataFrame, **overrides: Column) -> DataFrame:
    """Expand the ``row`` struct; ``overrides`` replace matching columns or append new ones."""
    row_columns = [
        overrides.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *[column.alias(name) for name, column in overrides.items()]
    )


def add_document_key(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``text`` and ``row``, where the key is unique and increases with ``doc_id``.

    If the ids are unique and non-null, they are used as keys. Otherwise surrogate keys are
    generated, with null ids last and duplicate ids ordered by a hash of their text.
    """
    keyed_df = docs.select(
        col("doc_id").cast("long").alias("key"), "text", pack_row(docs)
    )
    if keyed_df.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
        return keyed_df
    sorted_df = keyed_df.withColumn("arrival", monotonically_increasing_id()).orderBy(
        asc_nulls_last("key"), xxhash64("text"), "arrival"
    )
    return checkpoint_table(
        sorted_df.select(monotonically_increasing_id().alias("key"), "text", "row")
    )


def join_annotations(
    df: DataFrame, annotations: DataFrame, join_keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join wide rows containing full texts to a narrow table that annotates some of them.

    Annotations grow with the corpus, so they are never broadcast, even if their files look small.
    A shuffle hash join avoids sorting the texts.
    """
    return df.join(annotations.hint("shuffle_hash"), join_keys, how)


def join_skewed_annotations(
    df: DataFrame, annotations: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join like ``join_annotations``, salting hot join keys to mitigate skew."""
    if salted := salt_hot_keys(df, annotations, join_keys):
        return join_annotations(*salted, [*join_keys, SALT], how).drop(SALT, IS_COPY)
    return join_annotations(df, annotations, join_keys, how)


def sanitize_text() -> Column:
    """Make ``text`` safe for Python UDFs: null becomes empty and invalid UTF-8 is replaced."""
    return make_valid_utf8(ifnull("text", lit(""))).alias("text")
