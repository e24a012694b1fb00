"""Mix sources to target weights by Poisson resampling.

Each source is assigned the sampling rate that brings its share of the text to its target weight. A
document's copy count is drawn from a Poisson distribution with that mean, by inverse transform
sampling on a hash of the document. Documents are sampled independently, so a hot source causes no
skew, and a retried task produces the same copies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    col,
    count,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    ifnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wearline.functions.arrays import bind
from wearline.functions.missing import named
from wearline.llm.exchange import shuffle_partitions
from wearline.llm.expressions import running_sums, uniform
from wearline.llm.tables import checkpoint_table, unpack_row
from wearline.operators.skew import join_null_safe, lookup_join

MAX_BROADCAST_BYTES = 16 << 20

# Documents with more copies than this are replicated across multiple tasks.
_COPIES_PER_TASK = 64


def temperature_weights(temperature: float) -> Column:
    """Weight each source by its size to the power 1 / temperature; 1 preserves the original mix."""
    return F.pow("n_bytes", 1 / temperature)


def source_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | Column, epochs: float = 1.0
) -> DataFrame:
    """Compute ``n_docs``, ``n_bytes``, target ``share`` and sampling ``rate`` per ``source``.

    ``weights`` is a mapping from source to weight, or an expression over ``source``, ``n_docs`` and
    ``n_bytes``. Weights are normalized to sum to 1 over the sources present; a source without a
    positive weight gets rate 0. Null is treated as a separate source. A document's size is its byte
    length plus one, so empty and null texts have a nonzero size. ``epochs`` is the expected size of
    the mix relative to the corpus.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    weight = weights if isinstance(weights, Column) else _lookup_source_weight(weights)
    source_stats = checkpoint_table(
        docs.groupBy("source")
        .agg(
            count("*").alias("n_docs"),
            F.sum(ifnull(octet_length("text"), lit(0)) + 1).alias("n_bytes"),
        )
        .withColumn(
            "weight", greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
        )
    )
    total_bytes, total_weight = source_stats.agg(
        F.sum("n_bytes"), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * epochs * (total_bytes or 0) / col("n_bytes")
    return source_stats.select(
        "source", "n_docs", "n_bytes", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target weight and shuffle the documents.

    See ``source_rates`` for weights, nulls and sizes. The result has the input columns plus a
    zero-based ``copy`` index and ``shuffle_key``, by which it is globally sorted. Rows with the
    same source, id and text each get the same number of copies; corresponding copies share a
    shuffle key, and the order of ties is unspecified. Texts are never split or truncated. Empty
    input produces an empty result.
    """
    rates = checkpoint_table(
        source_rates(docs, weights, epochs).select("source", *_poisson_cdf(col("rate")))
    )
    row_bytes = (
        32 + ifnull(octet_length("source"), lit(0)) + 8 * array_size("cumulative")
    )
    rates_bytes, max_copies = rates.agg(
        F.sum(row_bytes), F.max(col("least") + array_size("cumulative"))
    ).first()

    # Pass input columns through with positional aliases: Spark fails to prune a struct below
    # generators.
    passthrough_columns = {f"column_{i}": name for i, name in enumerate(docs.columns)}
    hashed_docs = docs.select(
        "source",
        xxhash64(lit(seed), "doc_id", "text").alias("identity"),
        *[named(name).alias(alias) for alias, name in passthrough_columns.items()],
    )
    if (rates_bytes or 0) <= MAX_BROADCAST_BYTES:
        docs_with_rates = join_null_safe(
            hashed_docs, broadcast(rates), ["source"], "inner"
        )
    else:
        docs_with_rates = lookup_join(hashed_docs, rates, ["source"], "inner")

    cdf_prefix = F.filter(
        "cumulative", lambda probability: probability <= uniform("identity")
    )
    docs_with_counts = docs_with_rates.select(
        "identity",
        *passthrough_columns,
        (col("least") + array_size(cdf_prefix)).alias("n"),
    )
    batches = docs_with_counts.filter("n > 0").withColumn(
        "first", explode(sequence(lit(0), col("n") - 1, lit(_COPIES_PER_TASK)))
    )
    if (max_copies or 0) > _COPIES_PER_TASK:
        batches = batches.repartition(
            shuffle_partitions(docs.sparkSession), "identity", "first"
        )
    last_copy = least(col("first") + _COPIES_PER_TASK, "n") - 1
    copies = batches.withColumn("copy", explode(sequence("first", last_copy)))

    row = struct(
        *[col(alias).alias(name) for alias, name in passthrough_columns.items()]
    ).alias("row")
    shuffled = _sort_by_uniform_key(
        copies.select(row, "copy", uniform("identity", "copy").alias("shuffle_key"))
    )
    return unpack_row(shuffled, copy=col("copy"), shuffle_key=col("shuffle_key"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight


def _poisson_cdf(rate: Column) -> list[Column]:
    """Return a truncated Poisson CDF (``cumulative``) and the count it starts at (``least``).

    Counts more than nine standard deviations from the mean have probabilities below the resolution
    of a 53-bit hash. Probabilities are built from the ratios p(k) / p(k - 1) = rate / k and then
    normalized, because computing exp(-rate) directly underflows.
    """
    min_count = greatest(floor(rate - 9 * sqrt(rate)), lit(0))
    counts = sequence(min_count, ceil(rate + 9 * sqrt(rate) + 12))
    log_ratios = transform(
        counts, lambda k: when(k > min_count, log(rate / k)).otherwise(0.0)
    )
    masses = transform(
        running_sums(log_ratios, "double"), lambda log_mass: exp(log_mass)
    )
    cdf = bind(
        running_sums(masses, "double"),
        lambda sums: transform(sums, lambda mass: mass / element_at(sums, -1)),
    )
    zero_rate_cdf = array(lit(1.0))
    return [
        min_count.alias("least"),
        when(rate > 0, cdf).otherwise(zero_rate_cdf).alias("cumulative"),
    ]


def _sort_by_uniform_key(rows: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key`` using equal-width range partitions.

    The key is uniform, so partitions are balanced without the sampling pass of a regular sort.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
