"""Trip feeds as Structured Streaming queries.

The stream's progress lies in a checkpoint folder next to its output, so a stopped query
restarted on the same folders resumes where it left off. Every micro-batch writes its own
part of the output under its batch id; one that is repeated after a failure replaces its part.

Late store-and-forward trips are never dropped. Instead of keeping every trip id in the
stream's state for ever, a batch is compared with the ids already in the trip table, so memory
does not grow with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurewright.session import new_run_dir
from featurewright.sources.tables import table_path

TRIP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vendor_id", T.LongType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("pickup_longitude", T.DoubleType()),
    T.StructField("pickup_latitude", T.DoubleType()),
    T.StructField("dropoff_longitude", T.DoubleType()),
    T.StructField("dropoff_latitude", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("trip_duration", T.LongType()),
])


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of trip rows from parquet files matching ``source`` (a folder that new files land
    in, or a file pattern), with their place in the order of arrival as ``arrival``."""
    reader = spark.readStream.schema(TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = [F.col(f"_metadata.{part}") for part in ("file_modification_time", "file_path", "row_index")]
    return reader.parquet(source).select("*", F.struct(*place).alias("arrival"))


def hour_of(time: Column) -> Column:
    """The time's hour, free of any time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.dayofmonth(time), F.hour(time), zero, zero)


def _run(spark: SparkSession, source: str, out_dir: str) -> None:
    """Add what is new in the feed to ``trips`` (first arrival of each id) and to ``hourly``."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = batch.groupBy("id").agg(F.min_by(F.struct(*TRIP_SCHEMA.names), "arrival").alias("trip")).select("trip.*")
        if batch_id:
            known = session.read.parquet(f"{out_dir}/trips").where(F.col("batch") < batch_id).select("id")
            first = first.join(known, "id", "left_anti")
        first.write.mode("overwrite").parquet(f"{out_dir}/trips/batch={batch_id}")
        hours = session.read.schema(TRIP_SCHEMA).parquet(f"{out_dir}/trips/batch={batch_id}")
        hours = hours.groupBy(hour_of(F.col("pickup_datetime")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("trips"), F.count("trip_duration").alias("train_trips"),
            F.sum("trip_duration").alias("duration"))
        hours.write.mode("overwrite").parquet(f"{out_dir}/hourly/batch={batch_id}")

    query = (trip_stream(spark, source).writeStream.foreachBatch(commit)
             .option("checkpointLocation", f"{out_dir}/_progress").trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_trips(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Append each new trip id once to a parquet trip table (first arrival wins)."""
    _run(spark, source, out_dir)
    return spark.read.parquet(f"{out_dir}/trips").select(*TRIP_SCHEMA.names)


def table_pattern(data_dir: str, name: str) -> str:
    """A file pattern naming one table; a stream source needs a pattern or a folder."""
    base, file = table_path(data_dir, name).rsplit("/", 1)
    return f"{base}/{{{file}}}"


def taxi_trip_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trip table built from the trip feed."""
    return ingest_trips(spark, table_pattern(data_dir, "taxi_trips"), new_run_dir(spark, "taxi_trip_stream"))


def hourly_counts(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Trips, train trips and mean duration per pickup hour.

    Each batch adds its counts; an hour's row is their sum, so late trips revise it."""
    _run(spark, source, out_dir)
    hours = spark.read.parquet(f"{out_dir}/hourly").groupBy("hour_start").agg(
        F.sum("trips").alias("trips"), F.sum("train_trips").alias("train_trips"), F.sum("duration").alias("duration"))
    return hours.select("hour_start", "trips", "train_trips",
                        F.try_divide(F.col("duration").cast("double"), F.col("train_trips")).alias("mean_duration"))


def taxi_hourly_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trip counts and mean duration from the trip feed."""
    return hourly_counts(spark, table_pattern(data_dir, "taxi_trips"), new_run_dir(spark, "taxi_hourly_stream"))
