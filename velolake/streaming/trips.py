"""Streaming views of the trip table: monthly counts and hourly station departures.

Trip rows arrive as a stream. A row identical to one seen before (all 14 columns, NULLs
equal) is dropped however late it comes, through streaming de-duplication whose state
lives in the checkpoint. Each micro-batch counts the rows that are new and adds these counts
to the result table, whose readers sum them up; nothing written before is read or rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.text import rider_class
from velolake.plans.specs import TRIP_COLUMNS
from velolake.streaming.common import drain, read_batches, state_dir, stream_table, use_rocksdb_state, write_batch


def row_digest(df: DataFrame, columns: list[str]):
    """A 256-bit digest of a whole row; NULLs are distinguished from every value.

    The JSON form names every non-NULL field, so rows that differ in any column (or in
    which columns are NULL) get different text; SHA-256 over it makes collisions
    negligible at any table size. Floating-point ``-0.0`` is folded into ``0.0`` first,
    as Spark's own grouping does, and times are written out to the microsecond.
    """
    kinds = dict(df.dtypes)

    def written(c: str) -> Column:
        if kinds[c].startswith("timestamp"):
            return F.col(c).cast("string").alias(c)
        return (F.col(c) + F.lit(0.0)).alias(c) if kinds[c] in ("double", "float") else F.col(c)

    fields = [written(c) for c in columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def unique_trips(trips: DataFrame) -> DataFrame:
    """Streaming de-duplication over the 14 trip columns.

    The state keeps only a 32-byte digest per distinct row, not the row itself.
    """
    rows = trips.select(*TRIP_COLUMNS)
    keyed = rows.withColumn("row_key", row_digest(rows, TRIP_COLUMNS))
    return keyed.dropDuplicates(["row_key"]).drop("row_key")


def _counted(trips: DataFrame, keys: list[Column], name: str, ddl: str, base: str) -> DataFrame:
    """Distinct streamed ``trips`` per ``keys``, as the column ``name`` beside those of ``ddl``.

    The counts of every micro-batch are kept below ``base``, with the stream's progress.
    """
    spark, table = trips.sparkSession, f"{base}/{name}"

    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)), table, batch_id)

    drain(unique_trips(trips).writeStream.foreachBatch(add).option("checkpointLocation", f"{base}/checkpoint")
          .trigger(availableNow=True).start())
    counts = read_batches(spark, table, f"{ddl}, {name} bigint").drop("batch")
    return counts.groupBy(*[c for c in counts.columns if c != name]).agg(F.sum(name).alias(name))


def monthly_counts_stream(spark: SparkSession, root: str, location: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Monthly ride counts per rider class, kept current as trip rows stream in."""
    use_rocksdb_state(spark)
    keys = [F.col("yyyymm"), rider_class(F.col("member_type")).alias("rider_class")]
    return _counted(stream_table(spark, root, "bike_trips", max_files), keys, "rides", "yyyymm string, rider_class string",
                    state_dir(spark, "monthly-counts", location))


def station_hourly_stream(spark: SparkSession, root: str, location: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Departures per station and calendar hour of start, by event time, late rows kept."""
    use_rocksdb_state(spark)
    trips = stream_table(spark, root, "bike_trips", max_files).where("start_time IS NOT NULL AND start_station_id IS NOT NULL")
    keys = [F.col("start_station_id"), F.window("start_time", "1 hour")["start"].alias("window_start")]
    return _counted(trips, keys, "departures", "start_station_id string, window_start timestamp_ntz",
                    state_dir(spark, "station-hourly", location))
