"""Single pipeline steps agree with the brute-force oracle and with the full jobs."""

import pandas as pd
import pytest

from tests import brute
from tests.compare import assert_same_rows
from velolake.jobs import landing, steps
from velolake.plans.specs import TRIP_COLUMNS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


def test_month_plan_spans_landed_months(spark, folder):
    months = [r.yyyymm for r in steps.month_plan(spark, folder).collect()]
    assert months[0] == "202201" and months[-1] == "202412" and len(months) == 36


def test_project_or_null_matches_binding(spark, folder):
    got = steps.project_or_null(spark, folder).toPandas()
    kept, rejects, _ = brute.trip_rows(folder)
    assert len(got) == len(kept) + len(rejects)
    keys = {(r["path"], r["member"]) for r in kept}
    assert set(zip(got.path, got.member)) >= keys


def test_casts_agree_with_conform(spark, folder):
    ts = steps.cast_timestamp(spark, folder).toPandas()
    bad_start = ts[ts.start_text.notna() & ts.start_time.isna()]
    rejects = landing.trip_rejects(spark, folder).toPandas()
    assert set(zip(bad_start.path, bad_start.member, bad_start.record_no)) == set(
        zip(*[rejects[rejects.reason == "bad_start_time"][c] for c in ("path", "member", "record_no")]))
    dbl = steps.cast_double(spark, folder).toPandas()
    assert (dbl.start_lat.notna() == dbl.start_lat_text.notna()).all()


def test_filter_end_time_flags(spark, folder):
    got = steps.filter_end_time(spark, folder).toPandas()
    dropped = got[~got.kept]
    assert (dropped.end_time < pd.Timestamp("2011-01-01")).all()
    assert (got[got.kept].end_time.isna() | (got[got.kept].end_time >= pd.Timestamp("2011-01-01"))).all()


def test_union_members_is_backfill_with_lineage(spark, folder):
    got = steps.union_members(spark, folder).toPandas()
    assert_same_rows(got[TRIP_COLUMNS], landing.backfill_rows(spark, folder).toPandas())


def test_sinks_round_trip(spark, folder):
    rows = landing.backfill_rows(spark, folder).toPandas()
    assert_same_rows(steps.parquet_write(spark, folder).toPandas(), rows)
    assert_same_rows(steps.table_append(spark, folder).toPandas(), rows)
    monthly = steps.lake_write_monthly(spark, folder).toPandas()
    assert dict(zip(monthly.yyyymm, monthly.rows)) == rows.groupby("yyyymm").size().to_dict()
    cols = steps.table_create(spark, folder).toPandas()
    assert list(cols.column_name) == TRIP_COLUMNS and cols.is_partition.tolist()[-1]
    assert steps.table_overwrite(spark, folder).count() == pd.read_parquet(f"{folder}/stop_history.parquet").shape[0]


def test_snapshot_sink(spark, folder):
    got = steps.lake_write_snapshot(spark, folder).toPandas()
    stops = landing.ingest_gtfs_stops(spark, folder).groupBy("gtfs_snapshot_date").count().toPandas()
    mine = got[got.table_name == "mbta_stops"]
    assert dict(zip(mine.gtfs_snapshot_date, mine.rows)) == dict(zip(stops.gtfs_snapshot_date, stops["count"]))
