"""Tests for source mixing: sampling rates, copy count distribution and shuffling."""

import math
import re
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.llm.corpora import with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, load_rows, explain_plan, settings, table
from wearline.llm import mixing, queries
from wearline.llm.expressions import uniform
from wearline.llm.mixing import mix_sources, source_rates, temperature_weights

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def skewed(spark):
    """Build 20,000 documents skewed by source: 80% hot, 15% null and 5% rare (twice the size)."""
    bucket = col("id") % 20
    source = when(bucket < 16, "hot").when(bucket == 19, "rare")
    text = when(bucket == 19, "x" * 19).otherwise("x" * 9)
    return (
        spark.range(20_000).select("id", text, source).toDF("doc_id", "text", "source")
    )


def test_source_rates_match_target_shares(spark):
    rows = [(1, "x" * 59, "a"), (2, "é" * 14, "b"), (3, None, "b"), (4, "x" * 9, None)]
    rates = source_rates(
        table(spark, SCHEMA, rows), {"a": 1, "b": 3, "absent": 9}, epochs=2
    )
    expected = [
        ("a", 1, 60, 0.25, 50 / 60),
        ("b", 2, 30, 0.75, 5.0),
        (None, 1, 10, 0.0, 0.0),
    ]
    assert_same_rows(rates, expected)


def test_copy_counts_are_poisson_and_match_weights(skewed):
    mixed = mix_sources(skewed, {"hot": 0.3, None: 0.3, "rare": 0.4}).collect()
    shares = Counter()
    for row in mixed:
        shares[row.source] += (len(row.text) + 1) / 210_000
    assert shares == pytest.approx({"hot": 0.3, None: 0.3, "rare": 0.4}, abs=0.02)

    histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source is None).values()
    )
    for num_copies in range(1, 7):
        expected = 3000 * math.exp(-2.1) * 2.1**num_copies / math.factorial(num_copies)
        assert abs(histogram[num_copies] - expected) < 4 * math.sqrt(expected)


def test_query_matches_reference_poisson_inversion(spark, tmp_path):
    rows = [
        (n, "x" * (n % 7), ["hot", "hot", None, f"rare {n % 3}"][n % 4])
        for n in range(300)
    ]
    rows += [(None, None, "hot"), rows[5], (300, "very long " * 100_000, "books")]
    docs = table(spark, SCHEMA, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text or "") + 1

    def count_copies(source: str | None, draw: float) -> int:
        rate = (
            5
            * sizes.total()
            / math.sqrt(sizes[source])
            / sum(map(math.sqrt, sizes.values()))
        )
        pmf = (
            math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count()
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > draw)

    draws = docs.withColumn(
        "draw", uniform(xxhash64(lit(0), "doc_id", "text"))
    ).collect()
    expected = [
        (*row[:3], i)
        for row in draws
        for i in range(count_copies(row.source, row.draw))
    ]
    mixed = queries.mixed_sources(
        spark, write_corpus(tmp_path, documents=docs), epochs=5
    )
    assert_same_rows(mixed.drop("shuffle_key"), expected)
    assert {row[0] for row in expected} == {row[0] for row in rows}


def test_shuffle_is_global_and_depends_only_on_seed(spark, skewed, monkeypatch):
    mixed = mix_sources(skewed, temperature_weights(2)).collect()
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    assert (
        abs(np.corrcoef(range(len(mixed)), [row.doc_id for row in mixed])[0, 1]) < 0.05
    )
    assert mixed != mix_sources(skewed, temperature_weights(2), seed=1).collect()

    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        assert (
            mixed
            == mix_sources(skewed.repartition(3), temperature_weights(2)).collect()
        )


def test_mixed_output_supports_column_projection(skewed):
    mixed = mix_sources(skewed.filter("doc_id < 100"), temperature_weights(2))
    full_table = mixed.toArrow()
    for columns in (["doc_id", "text"], ["source", "doc_id", "copy"], ["text"]):
        assert_same_rows(mixed.select(columns), full_table.select(columns))


def test_tiny_source_is_upsampled_thousands_of_times(spark):
    docs = table(spark, SCHEMA, [(1, "x" * 99_998, "large"), (2, "", "tiny")])
    copies = [
        row["copy"] for row in mix_sources(docs, {"tiny": 1}, epochs=0.5).collect()
    ]
    assert abs(len(copies) - 50_000) < 4 * math.sqrt(50_000)
    assert sorted(copies) == list(range(len(copies)))


def test_mix_sources_handles_edge_cases(spark):
    docs = with_conflicting_columns(
        table(spark, SCHEMA, [(None, None, None), (1, "a", "s"), (1, "a", "s")])
    )
    mixed = mix_sources(docs, temperature_weights(1), epochs=30)
    assert mixed.columns == [*docs.columns, "copy", "shuffle_key"]
    assert set(mixed.drop("copy", "shuffle_key").collect()) == set(docs.collect())
    assert set(
        Counter(row["copy"] for row in mixed.filter("doc_id = 1").collect()).values()
    ) == {2}
    assert mix_sources(docs, {}).isEmpty()
    assert mix_sources(docs.limit(0), temperature_weights(2)).isEmpty()


def test_query_avoids_python_udfs_and_preserves_documents(spark, typical):
    originals = {tuple(row.values()) for row in load_rows(typical, "documents")}
    mixed = queries.mixed_sources(spark, typical)
    assert not re.search("Python|Arrow", explain_plan(mixed))
    rows = mixed.collect()
    assert {row[:5] for row in rows} <= originals
    assert len(rows) == pytest.approx(len(originals), rel=0.15)
