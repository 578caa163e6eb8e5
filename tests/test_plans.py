"""Plan shape: size independent of the number of files, no per-layout branches, pruned scans."""

import datetime as dt

from tests.fixtures import csv_text, write_landing
from velolake.jobs import analyses, landing
from velolake.jobs.ingest import lake_trips
from velolake.sinks import lake as K


def plan_nodes(df) -> int:
    return len([ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines() if ln.strip()])


def test_conform_plan_size_does_not_follow_files(spark, data_root, tmp_path):
    header = ["ride_id", "started_at", "ended_at"]
    # A made-up folder with three archives of one layout.
    write_landing(tmp_path, "trip_archives", [
        (f"file:/landing/s/2024{m:02d}-bluebikes-tripdata.zip", {"t.csv": csv_text(header, [["x", "", ""]])},
         dt.datetime(2024, 6, 1)) for m in (1, 2, 3)])
    small = landing.conform_trips(spark, str(tmp_path))
    large = landing.conform_trips(spark, f"{data_root}/sf0.01")
    assert plan_nodes(small) == plan_nodes(large)


def test_lake_read_prunes_partitions(spark, tmp_path):
    df = spark.createDataFrame([("a", "202401"), ("b", "202402")], "ride_id string, yyyymm string")
    K.write_partitions(df, f"{tmp_path}/bluebikes", "yyyymm", ["202401", "202402"])
    plan = lake_trips(spark, str(tmp_path), ["202402"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyymm" in plan and "202402" in plan


def test_analysis_scan_reads_only_needed_columns(spark, data_root):
    plan = analyses.implausible_trips(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "start_station_name" not in read and "ride_id" not in read
