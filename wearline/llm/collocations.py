"""Mine collocations from the merged n-gram stripes of a corpus.

A single stripes table provides all the statistics. Its entries give the candidate phrases and their
counts, its totals give the subphrase frequencies, and its maxima give the count of each phrase's
most frequent extension.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wearline.llm.exchange import shuffle_partitions
from wearline.llm.stripes import merged_stripes
from wearline.llm.tables import join_skewed_annotations, checkpoint_table

# Top-k fan-in: each ranking round reduces the number of salt buckets by this factor.
_LANES_MERGED = 16


def mine_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumed_percent: int = 80,
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per ``lang``.

    Only A-Z are lowercased, words are split on spaces and tabs, and phrases never span a delimiter
    in ``stripes.PIECE_ENDS``. Overlapping occurrences are all counted.

    Returns ``lang``, ``phrase``, ``count``, ``lang_words`` (total words in the language) and the
    phrase's lowest-scoring two-way split: ``left_count``, ``right_count`` and ``score``, the Dice
    coefficient in millionths, rounded down. Ties go to the first split. A phrase is dropped if a
    longer candidate containing it has at least ``subsumed_percent`` percent of its count.

    Null text is treated as empty and null ``lang`` as ``und``. Texts may have any length, rows are
    not deduplicated, ``doc_id`` and other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1 and max_words at least 2")
    stripes = merged_stripes(docs, max_words, min_count, bucket_bytes)
    candidates = (
        stripes.filter(F.size("prefix") > 0)
        .select("lang", "prefix", explode("extensions").alias("word", "count"))
        .select("lang", array_append("prefix", col("word")).alias("words"), "count")
    )
    enriched = _join_subphrase_counts(candidates, _prefix_stats(stripes, candidates))
    is_subsumed = 100 * _widen_count(col("longer")) >= subsumed_percent * _widen_count(
        col("count")
    )
    min_split = array_min(
        transform(sequence(lit(1), F.size("words") - 1), _score_split)
    )
    return (
        enriched.filter((col("longer") == 0) | ~is_subsumed)
        .withColumn("weakest", min_split)
        .select(
            "lang",
            array_join("words", " ").alias("phrase"),
            "count",
            "weakest.left_count",
            "weakest.right_count",
            col("totals")[0].alias("lang_words"),
            "weakest.score",
        )
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per language with their ``rank``.

    Orders by descending score, descending count, then phrase bytes. Ranks within salt buckets and
    merges their top rows, so no single task sorts an entire language.
    """
    n_salts = shuffle_partitions(collocations.sparkSession)
    while True:
        salt = pmod(xxhash64("phrase"), lit(n_salts))
        window = Window.partitionBy("lang", salt).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        ranked = collocations.withColumn("rank", row_number().over(window).cast("long"))
        collocations = ranked.filter(col("rank") <= limit)
        if n_salts == 1:
            return collocations
        n_salts = math.ceil(n_salts / _LANES_MERGED)


def _prefix_stats(stripes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``part``'s frequency (``total``) and its top extension's count (``longer``).

    A phrase occurs at least as often as any phrase containing it, so the maximum is always found
    among the candidates that extend it by one word to the left or right.
    """
    prefixes = stripes.select("lang", col("prefix").alias("part"), "total", "top")
    suffixes = candidates.select(
        "lang", expr("slice(words, 2, size(words))"), lit(0), "count"
    )
    return (
        prefixes.union(suffixes)
        .groupBy("lang", array_join("part", " ").alias("part"))
        .agg(F.sum("total").alias("total"), F.max("top").alias("longer"))
    )


def _join_subphrase_counts(candidates: DataFrame, prefix_stats: DataFrame) -> DataFrame:
    """Add ``longer`` and a ``totals`` count map: key k for the first k words, -k for the rest."""
    size, cut = F.size("words"), col("cut")
    part = when(cut >= 0, F.slice("words", 1, cut)).otherwise(
        F.slice("words", 1 - cut, size)
    )
    subphrases = checkpoint_table(
        candidates.withColumn("cut", explode(sequence(1 - size, size))).withColumn(
            "part", array_join(part, " ")
        )
    )
    return (
        join_skewed_annotations(subphrases, prefix_stats, ["lang", "part"], "inner")
        .groupBy("lang", "words", "count")
        .agg(
            map_from_entries(collect_list(struct("cut", "total"))).alias("totals"),
            F.max(when(cut == size, col("longer")).otherwise(0)).alias("longer"),
        )
    )


def _score_split(cut: Column) -> Column:
    left = col("totals")[cut]
    right = col("totals")[-cut]
    score = call_function(
        "div",
        2_000_000 * _widen_count(col("count")),
        _widen_count(left) + _widen_count(right),
    )
    return struct(
        score.alias("score"),
        cut.alias("cut"),
        left.alias("left_count"),
        right.alias("right_count"),
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal to avoid overflow in sums and products."""
    return count.cast("decimal(20, 0)")
