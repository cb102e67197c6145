"""Typed trip table from the raw train and test trip files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.sources.versions import publish, read_current

#: Columns of a trip file and their types; times are read as text first.
TRIP_TYPES = {
    "id": "string", "vendor_id": "bigint", "pickup_datetime": "timestamp_ntz", "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint", "pickup_longitude": "double", "pickup_latitude": "double",
    "dropoff_longitude": "double", "dropoff_latitude": "double", "store_and_fwd_flag": "string", "trip_duration": "bigint",
}
TEST_LACKS = ("dropoff_datetime", "trip_duration")
BROKEN = "broken_line"
DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def read_trip_file(spark: SparkSession, path: str, split: str) -> DataFrame:
    """A headered CSV file of trips with every column, times still as text.

    Numbers get their declared types. A line that doesn't fit them keeps its text in
    ``broken_line``. The test file has neither drop-off time nor duration.
    """
    lacking = TEST_LACKS if split == "test" else ()
    declared = {c: "string" if kind == "timestamp_ntz" else kind for c, kind in TRIP_TYPES.items() if c not in lacking}
    schema = ", ".join(f"{c} {kind}" for c, kind in {**declared, BROKEN: "string"}.items())
    reader = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
    rows = reader.option("columnNameOfCorruptRecord", BROKEN).csv(path)
    missing = {c: F.lit(None).cast("string" if TRIP_TYPES[c] == "timestamp_ntz" else TRIP_TYPES[c]) for c in lacking}
    return rows.withColumns({**missing, "split": F.lit(split)}).select("split", *TRIP_TYPES, BROKEN)


def parse_time(c: str) -> Column:
    """A time without zone from text; NULL for anything but a real date and time."""
    return F.when(col(c).rlike(DATE_AND_TIME), F.expr(f"try_cast(`{c}` AS timestamp_ntz)"))


def parsed(trips: DataFrame) -> DataFrame:
    """Trips with real times, the ``line`` they came from, and the ``reason`` why it is unreadable, else NULL."""
    reason = (
        F.when(F.col(BROKEN).isNotNull(), F.lit("broken line"))
        .when(F.col("id").isNull(), F.lit("no id"))
        .when(F.col("pickup_datetime").isNull(), F.lit("no pickup time"))
        .when(parse_time("pickup_datetime").isNull(), F.lit("pickup time is no date and time"))
    )
    times = {c: parse_time(c) for c, kind in TRIP_TYPES.items() if kind == "timestamp_ntz"}
    return trips.withColumns({"reason": reason, "line": F.to_json(F.struct(*trips.columns)), **times})


def ingest_trips(spark: SparkSession, train_path: str, test_path: str, root: str) -> DataFrame:
    """Write the typed trip table and the quarantined lines as a new version below ``root``; return the trips.

    Every line read ends up in one of the two tables.
    """
    trips = read_trip_file(spark, train_path, "train").unionByName(read_trip_file(spark, test_path, "test"))
    rows = parsed(trips)
    version = f"{root}/{uuid.uuid4().hex}"
    typed = rows.where("reason is null").select(
        "id", "split", "vendor_id", "pickup_datetime", "dropoff_datetime", F.to_date("pickup_datetime").alias("pickup_date"),
        "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        F.coalesce(F.col("store_and_fwd_flag") == "Y", F.lit(False)).alias("store_and_fwd_flag"), "trip_duration",
    )
    typed.write.parquet(f"{version}/trips")
    rows.where("reason is not null").select("split", "id", "reason", "line").write.parquet(f"{version}/quarantine")
    publish(spark, root, version)
    return read_current(spark, root, "trips")
