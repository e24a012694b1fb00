"""Tests that vector search trees can be serialized to workers without this package installed."""

import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from tests.support import assert_same_rows
from wearline.llm import m_tree, queries, vp_tree
from wearline.llm.vectors import BestSoFar

SHARD = pa.table({"vec_id": [0, 1, 2], "vector": [[4.0, 3.0], [3.0, 4.0], [0.0, 9.0]]})

WORKER_SCRIPT = """
import pickle, sys
sys.modules["wearline"] = None
print(pickle.load(sys.stdin.buffer)())
"""


def run_in_isolated_worker(build_tree, tree_cls) -> str:
    def task() -> list[int]:
        tree_cls(build_tree(SHARD, 2)).search(
            SHARD, top_k := BestSoFar(SHARD["vec_id"].to_numpy(), 1)
        )
        return top_k.ids.ravel().tolist()

    stdout = subprocess.check_output(
        [sys.executable, "-c", WORKER_SCRIPT], input=cloudpickle.dumps(task)
    )
    return stdout.decode().strip()


def test_vp_tree_is_pickled_by_value():
    assert run_in_isolated_worker(vp_tree.build_tree, vp_tree.VPTree) == "[1, 0, 1]"


def test_m_tree_is_pickled_by_value():
    assert run_in_isolated_worker(m_tree.build_tree, m_tree.MTree) == "[2, 2, 1]"


@pytest.fixture
def folder(tmp_path) -> str:
    columns = {
        "vec_id": [0, 1, 2, 50],
        "embedding": [[4.0, 3.0], [3.0, 4.0], None, [0.0, 9.0]],
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    return str(tmp_path)


def test_nearest_neighbours_from_parquet(spark, folder):
    expected = [(0, 1, 1, 0.96), (0, 2, 50, 0.6), (50, 1, 1, 0.8), (50, 2, 0, 0.6)]
    assert_same_rows(queries.nearest_neighbours(spark, folder), expected)


def test_highest_inner_products_from_parquet(spark, folder):
    expected = [(0, 1, 50, 27 * 1024**2), (0, 2, 1, 24 * 1024**2)]
    assert_same_rows(queries.highest_inner_products(spark, folder), expected)
