"""Tests for reshaping, encoding and binning options, and for applying user-defined functions."""

import json
from collections import ChainMap, defaultdict
from contextlib import suppress
from math import inf, nan

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    jobs_started,
    load_rows,
    settings,
    table,
    write_tables,
)
from wearline.errors import TooLargeError
from wearline.operators import (
    binning,
    categories,
    nested,
    projections,
    reshape,
    tabulate,
    user_code,
)
from wearline.queries.monitoring import export_field_census
from wearline.queries.reshaping import flatten_documents


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        ("a", "x", 1.0),
        ("a", "x", 3.0),
        ("a", "y", 8.0),
        ("b", "y", nan),
        (None, None, 5.0),
    ]
    return table(spark, "shop string, item string, price double", rows)


def test_flatten_discovers_keys_across_rows_and_respects_limits(spark):
    rows = [({"b": {"c": 1}}, {"k.1": [1]}), (None, {"z": None})]
    df = table(spark, "a struct<b: struct<c: int>>, m map<string, array<int>>", rows)
    flat_df = nested.flatten(df)
    assert flat_df.columns == ["a.b.c", "m.k.1", "m.z"]
    assert_same_rows(flat_df, [(1, [1], None), (None, None, None)])
    assert nested.flatten(df, "_", max_level=1).columns == ["a_b", "m_k.1", "m_z"]
    assert projections.drop_by_suffix(flat_df, [".c", "z"]).columns == ["m.k.1"]
    with pytest.raises(TooLargeError):
        nested.flatten(df, max_keys=1)


def test_stack_can_keep_missing_values(sales):
    long_df = reshape.stack(
        sales.where("shop = 'b'"), ["shop"], ["price"], keep_missing=True
    )
    assert_same_rows(long_df, [("b", "price", None)])


def test_pivot_reports_ambiguous_cells(sales):
    wide_df, ambiguous_df = reshape.pivot_unique(
        sales, ["shop"], "item", "price", {"x": "x", "y": "y"}
    )
    assert_same_rows(wide_df, [("b", None, None)])
    assert_same_rows(ambiguous_df, [("a", "x", 2)])


def test_wide_to_long_fills_missing_stub_column_with_null(spark):
    wide_df = table(spark, "id int, a1 int, a2 int, b2 string", [(7, 1, 2, "z")])
    long_df = reshape.wide_to_long(
        wide_df, ["id"], ["a", "b"], "n", separator="", suffix=r"\d"
    )
    assert_same_rows(long_df, [(7, "1", 1, None), (7, "2", 2, "z")])


def test_concat_can_keep_only_shared_columns(sales):
    tables = {"all": sales, "few": sales.select("price", "shop")}
    combined_df = reshape.concat(tables, "origin", shared_only=True)
    assert (combined_df.columns, combined_df.count()) == (
        ["origin", "shop", "price"],
        10,
    )


def test_one_hot_encode_infers_categories(sales):
    assert categories.one_hot_encode(sales, "item").columns == [
        "shop",
        "price",
        "item_x",
        "item_y",
    ]
    encoded_df = categories.one_hot_encode(
        sales.select("item"), "item", None, True, drop_first=True
    )
    assert_same_rows(encoded_df, [(0, 0), (0, 0), (1, 0), (1, 0), (0, 1)])


def test_factorize_treats_nan_as_missing(sales):
    codes_df = categories.factorize(sales.select("price"), "price")
    assert_same_rows(codes_df, [(1.0, 0), (3.0, 1), (5.0, 2), (8.0, 3), (None, -1)])


def test_pivot_table_infers_pivot_values_and_fills_empty_cells(sales):
    pivoted_df = tabulate.pivot_table(sales, "shop", "item", ["price"], fill=0.0)
    assert_same_rows(pivoted_df, [("a", 2.0, 8.0), ("b", 0.0, 0.0)])


def test_crosstab_result_is_unchanged_above_max_levels(sales):
    chunked_df = tabulate.crosstab(sales, "shop", "item", max_levels=1)
    assert_same_rows(chunked_df, tabulate.crosstab(sales, "shop", "item"))
    assert chunked_df.where("shop = 'b' AND item = 'x'").first().row_count == 0


def test_replacements_do_not_cascade(sales):
    replaced_col = projections.replace_values(
        "item", {"x": "y", "y": "x", None: "none"}
    )
    assert_same_rows(sales.select(replaced_col), zip(["y", "y", "x", "x", "none"]))


@pytest.mark.parametrize("right", [True, False])
def test_bin_number_matches_pandas_at_and_between_edges(spark, right):
    values = [-inf, -1, 0, 0.5, 1, 2, 5, 7, 9, 10, inf, nan]
    edges = [0, 1, 5, 7, 9]
    expected = pd.array(pd.cut(values, edges, right=right, labels=False), "Int32")
    binned_df = table(spark, "n int, v double", enumerate(values)).select(
        "n", binning.bin_number("v", edges, right)
    )
    assert_same_rows(
        binned_df, pd.DataFrame({"n": range(len(values)), "bin": expected})
    )


@pytest.mark.parametrize("values, span", [([4, 4], None), ([0, 1, 2, 2, 6, 7], (1, 6))])
def test_histogram_with_constant_values_or_explicit_range(spark, values, span):
    counts, edges = np.histogram(values, 5, span)
    density, _ = np.histogram(values, 5, span, density=True)
    result = binning.histogram(table(spark, "v int", zip(values)), "v", 5, span).drop(
        "weight_sum"
    )
    assert_same_rows(
        result, zip(range(5), edges[:-1], edges[1:], counts.tolist(), density)
    )


def test_joint_histogram(spark):
    points = np.random.default_rng(7).integers(0, 7, (200, 2))
    edges = {"x": [0, 2, 5], "y": [1, 2, 3, 6]}
    counts, _ = np.histogramdd(points, list(edges.values()))
    result = binning.joint_histogram(
        table(spark, "x int, y int", points.tolist()), edges
    )
    assert_same_rows(
        result, [(*cell, int(n), n) for cell, n in np.ndenumerate(counts) if n]
    )


def test_apply_rows_passes_nested_values_unchanged(spark):
    df = table(
        spark, "id long, tags array<long>", [(2**60 + 1, [1, None]), (None, None)]
    )
    result = user_code.apply_rows(df, lambda row: {"text": repr(row)}, "text string")
    expected = [
        f"{{'id': {2**60 + 1}, 'tags': [1, None]}}",
        "{'id': None, 'tags': None}",
    ]
    assert_same_rows(result.select("text"), zip(expected))


def test_group_udfs_receive_complete_groups(sales):
    stddev_df = user_code.reduce_groups(
        sales, ["shop"], ["price"], lambda g: g.price.std(), "s double"
    )
    assert_same_rows(stddev_df, [("a", 13**0.5), ("b", None), (None, None)])
    filtered_df = user_code.apply_groups(
        sales, ["shop"], ["price"], lambda g: g[g.price > 2], "price double"
    )
    assert_same_rows(filtered_df, [("a", 1, 3.0), ("a", 2, 8.0), (None, 1, 5.0)])


def test_large_group_logs_warning_and_is_not_split(sales, caplog):
    sizes_df = user_code.reduce_groups(
        sales, ["shop"], ["price"], len, "n long", warn_above_rows=2
    )
    assert_same_rows(sizes_df, [("a", 3), ("b", 1), (None, 1)])
    df = user_code.apply_groups(
        sales, ["shop"], ["item"], dict, "item string", warn_above_rows=2
    )
    assert (df.count(), caplog.text.count("a group of 3 rows")) == (5, 2)


def test_apply_batches_streams_groups_in_bounded_sorted_batches(spark):
    def summarize(batches):
        lengths, first, last = zip(
            *[(len(pdf), pdf.id.iloc[0], pdf.id.iloc[-1]) for pdf in batches]
        )
        yield {
            "n": [sum(lengths)],
            "small": [max(lengths) <= 50],
            "span": [last[-1] - first[0]],
        }

    df = spark.range(900).selectExpr("id", "nullif(least(id % 3, 1), 0) AS k")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        result = user_code.apply_batches(
            df, ["k"], ["id"], summarize, "n int, small boolean, span int"
        )
        assert_same_rows(result, [(None, 300, True, 897), (1, 600, True, 898)])


def test_flatten_documents_handles_high_cardinality_damage_types(spark, tmp_path):
    curves = {str(key): {"damage": [float(key)]} for key in range(10_001)}
    documents = [{"_id": "d", "damages": curves}, {"_id": "e", "damages": {"9999": {}}}]
    folder = write_tables(tmp_path, component_damages=[*documents, {"_id": "f"}])
    expected = [("d", f"damages.{key}.damage", 1) for key in curves]
    assert_same_rows(flatten_documents(spark, folder, str(tmp_path / "out")), expected)

    parts = [pq.read_table(path).to_pylist() for path in sorted(tmp_path.glob("out/*"))]
    assert sorted(row["_id"] for row in parts[0]) == ["d", "e", "f"]
    merged_row = ChainMap(*[row for part in parts for row in part if row["_id"] == "d"])
    assert all(
        merged_row[f"damages.{key}.damage"] == curves[key]["damage"] for key in curves
    )


def test_flatten_disambiguates_keys_differing_only_in_case(spark):
    flat_df = nested.flatten(table(spark, "m map<string, int>", [({"a": 1, "A": 2},)]))
    assert flat_df.first().asDict() == {"m.A": 2, "m.a~2": 1}


def test_field_profiling_job_count_is_independent_of_nesting_depth(spark, tmp_path):
    job_counts = []
    for depth in (2, 40):
        lines = [{"line_id": 1, "body": '{"a":' * depth + "1" + "}" * depth}]
        with jobs_started(spark) as jobs:
            folder = write_tables(tmp_path / str(depth), damage_exports=lines)
            assert export_field_census(spark, folder).first().field_path == ".".join(
                "a" * depth
            )
        job_counts.append(len(jobs))
    assert job_counts[0] == job_counts[1] < 8


@pytest.mark.parametrize("tables", ["typical", "odd"])
def test_field_profiling_matches_python_json_parser(spark, request, tables):
    type_names = {type(None): "null", bool: "boolean", str: "string", list: "list"}

    def iter_fields(document: dict, prefix: str = ""):
        for key, value in document.items():
            if not isinstance(value, dict):
                yield prefix + key, type_names.get(type(value), "number")
            elif len(value) == 1 and min(value).startswith("$"):
                yield prefix + key, min(value)
            else:
                yield from iter_fields(value, f"{prefix}{key}.")

    folder = request.getfixturevalue(tables)
    ids_by_field = defaultdict(set)
    for line in load_rows(folder, "damage_exports"):
        with suppress(json.JSONDecodeError):
            document = json.loads(line["body"] or "")
            for field in iter_fields(document) if isinstance(document, dict) else []:
                ids_by_field[field].add(line["line_id"])
    profile_df = export_field_census(spark, folder).drop("line_share", "mixed")
    assert_same_rows(
        profile_df,
        [(*field, len(ids), min(ids)) for field, ids in ids_by_field.items()],
    )


def test_bin_counts_match_pandas(spark):
    values = pd.Series([0, 1, 2, 2, 2, 5, 9, 10, nan])
    df = table(spark, "a double, b double", zip(values, values))
    counts_df = binning.bin_counts(df, [], {"a": 5, "b": [1, 2, 4, 9]})
    expected = [
        (column, bin_index, count, 9, count / 9)
        for column, bins in (("a", 5), ("b", [1, 2, 4, 9]))
        for bin_index, count in enumerate(values.value_counts(bins=bins, sort=False))
    ]
    assert_same_rows(counts_df, expected)


def test_align_tables_joins_on_key_and_rejects_duplicates(spark):
    tables = {
        "a": table(spark, "k int, v int", [(1, None), (2, 20), (None, 30)]),
        "b": table(
            spark, "v string, k long, w int", [("x", 1, 7), ("y", None, 8), ("z", 3, 9)]
        ),
    }
    outer_df = reshape.align_tables(tables, ["k"], "sides")
    assert outer_df.columns == ["k", "a_v", "b_v", "w", "sides"]
    matched = [(1, None, "x", 7, ["a", "b"]), (None, 30, "y", 8, ["a", "b"])]
    assert_same_rows(
        outer_df, [*matched, (2, 20, None, None, ["a"]), (3, None, "z", 9, ["b"])]
    )
    assert_same_rows(reshape.align_tables(tables, ["k"], "sides", "inner"), matched)
    with pytest.raises(PySparkException, match="more than once"):
        reshape.align_tables(
            {"a": tables["a"].union(tables["a"])}, ["k"], "sides"
        ).collect()


def test_apply_groups_merges_runs_across_blocks(spark, either_way):
    def run_length_encode(pdf: pd.DataFrame) -> pd.DataFrame:
        run_groups = pdf.groupby((pdf.v != pdf.v.shift()).cumsum()).v
        return pd.DataFrame({"v": run_groups.first(), "size": run_groups.size()})

    def merge_runs(prev: dict, curr: dict) -> dict | None:
        return {"size": prev["size"] + curr["size"]} if prev["v"] == curr["v"] else None

    df = table(
        spark,
        "k int, n int, v string",
        [(1, *e) for e in enumerate("abbbbbbbbbbcdaaaaa")],
    )
    result = user_code.apply_groups(
        df, ["k"], ["n"], run_length_encode, "v string, size long", merge_runs
    )
    expected = [("a", 1), ("b", 10), ("c", 1), ("d", 1), ("a", 5)]
    assert_same_rows(result, [(1, n, *run) for n, run in enumerate(expected, 1)])
