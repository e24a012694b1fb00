"""Tests that jobs restore the caller's session config and clean up only their own data."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from tests.support import SimulatedCrash, assert_same_rows, settings, table
from wearline import schemas
from wearline.plans.exports import decode_export
from wearline.session import (
    REPEATED_JSON_KEYS,
    IntermediateScope,
    materialize,
    switched_on,
)
from wearline.sources.folders import Folder
from wearline.sources.stored import StoredTable


def get_storage_dir(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_decode_export_allows_duplicate_keys_and_preserves_config(spark, tmp_path):
    first_id, last_id = (json.dumps({"$oid": digit * 24}) for digit in "12")
    lines_df = table(
        spark, schemas.EXPORT_LINES, [(1, f'{{"_id": {first_id}, "_id": {last_id}}}')]
    )
    original_conf = spark.conf.getAll
    decoded = decode_export(
        lines_df, StoredTable(spark, str(tmp_path), schemas.EXPORT_LINES)
    )
    assert (
        spark.conf.getAll == original_conf and REPEATED_JSON_KEYS not in original_conf
    )
    assert_same_rows(decoded.accepted.select("_id"), [("2" * 24,)])


def test_config_is_restored_after_exception(spark):
    with settings(spark, {REPEATED_JSON_KEYS: "false"}):
        with pytest.raises(SimulatedCrash), switched_on(spark, REPEATED_JSON_KEYS):
            raise SimulatedCrash("on purpose")
        assert spark.conf.get(REPEATED_JSON_KEYS, None) == "false"


def test_config_stays_enabled_until_last_thread_exits_context(spark):
    second_entered, first_exited = Event(), Event()

    def read_config_after_first_exit() -> str:
        with switched_on(spark, REPEATED_JSON_KEYS):
            second_entered.set()
            assert first_exited.wait(60)
            return spark.conf.get(REPEATED_JSON_KEYS)

    with ThreadPoolExecutor(1) as pool:
        with switched_on(spark, REPEATED_JSON_KEYS):
            future = pool.submit(read_config_after_first_exit)
            assert second_entered.wait(60)
        first_exited.set()
        assert future.result() == "true"
    assert spark.conf.get(REPEATED_JSON_KEYS, None) is None


def test_intermediates_are_tracked_per_scope_and_thread(spark):
    def write_intermediate() -> Path:
        return get_storage_dir(materialize(spark.range(1, numPartitions=1)))

    outer = IntermediateScope(spark)
    inner = IntermediateScope(spark)
    before_dir = write_intermediate()
    with outer.noting(), ThreadPoolExecutor(1) as pool:
        outer_dir = write_intermediate()
        other_thread_dir = pool.submit(write_intermediate).result()
        with inner.noting():
            inner_dir = write_intermediate()
    after_dir = write_intermediate()

    inner.remove()
    assert outer_dir.exists() and not inner_dir.exists()
    outer.remove()
    assert (
        not outer_dir.exists()
        and before_dir.exists()
        and after_dir.exists()
        and other_thread_dir.exists()
    )


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a, b", "ü+%20", "line\nbreak", "x=[1]"])
    for name in names:
        (tmp_path / name / "inner").mkdir(parents=True)
    folder = Folder(spark, str(tmp_path))
    assert folder.names() == names and folder.find("none") == []
    assert sorted(folder.find("*", "inner")) == [[name, "inner"] for name in names]
