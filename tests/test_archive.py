"""Tests that archive loads scan uploads once and detect new, updated, stale and duplicate trips."""

from datetime import datetime

from tests.support import assert_same_rows, get_parquet_mtimes, passes_over, write_rows
from wearline import schemas
from wearline.plans.archive import TripArchive
from wearline.sources.files import FileSource, create_empty_df


def make_trip_uploads(spark, upload_dir, *rows):
    """Write and load trips with no end time from (id, vehicle, start month, day received) rows."""
    trips = [
        {
            "trip_id": trip_id,
            "vehicle_id": vehicle_id,
            "started_at": datetime(2024, month, 1),
            "received_at": datetime(2024, 6, day),
        }
        for trip_id, vehicle_id, month, day in rows
    ]
    write_rows(upload_dir / "trips.parquet", "trips", trips)
    return FileSource(str(upload_dir)).load(spark, schemas.TRIPS)


def test_load_upserts_trips_with_single_scan_of_uploads(spark, tmp_path):
    archive = TripArchive(spark, f"{tmp_path}/archive")
    empty_df = create_empty_df(spark, schemas.TRIPS)
    assert archive.load(empty_df).isEmpty() and not archive.trips.write_count()
    initial_rows = [
        (1, 1, 1, 5),
        (1, 1, 1, 5),
        (2, 2, 1, 5),
        (3, 1, 2, 5),
        (4, 1, 3, 5),
    ]
    initial_counts_df = archive.load(
        make_trip_uploads(spark, tmp_path / "first", *initial_rows)
    )

    updates = [(5, 1, 1, 6), (6, 1, 3, 5)]
    stale = [(7, 2, 1, 4)]
    duplicates = [(3, 1, 2, 5)]
    inserts = [(8, 3, 1, 1), (9, 1, 4, 1), (9, 1, 4, 1)]
    uploads_df = make_trip_uploads(
        spark, tmp_path / "second", *updates, *stale, *duplicates, *inserts
    )
    with passes_over(spark) as count_scans:
        upsert_counts_df = archive.load(uploads_df)
        assert_same_rows(
            upsert_counts_df, [("2024-01", 1, 1), ("2024-03", 0, 1), ("2024-04", 1, 0)]
        )
    assert count_scans(tmp_path / "second") == 1
    assert upsert_counts_df.dtypes == initial_counts_df.dtypes
    assert_same_rows(
        initial_counts_df, [("2024-01", 2, 0), ("2024-02", 1, 0), ("2024-03", 1, 0)]
    )
    assert_same_rows(
        archive.trips.read().select("trip_id"), [(n,) for n in (2, 3, 5, 6, 8, 9)]
    )

    mtimes_before = get_parquet_mtimes(archive.trips.path)
    assert archive.load(uploads_df).isEmpty() and archive.load(empty_df).isEmpty()
    assert get_parquet_mtimes(archive.trips.path) == mtimes_before
