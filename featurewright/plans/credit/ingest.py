"""Typed ingest of the seven raw credit tables with a quarantine for rows
that lack their keys."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.functions.columns import col
from featurewright.plans.credit.schemas import CREDIT_SCHEMAS
from featurewright.session import output_root
from featurewright.sources.tables import nan_as_null, table_path
from featurewright.sources.versions import publish, read_current

# Key columns that every row of a table must carry.
REQUIRED_KEYS = {
    "applications": ["SK_ID_CURR"],
    "bureau": ["SK_ID_CURR", "SK_ID_BUREAU"],
    "bureau_balance": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_CURR", "SK_ID_PREV"],
    "pos_cash_balance": ["SK_ID_CURR", "SK_ID_PREV"],
    "installments_payments": ["SK_ID_CURR", "SK_ID_PREV"],
    "credit_card_balance": ["SK_ID_CURR", "SK_ID_PREV"],
}


def read_declared(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema, NaN stored as NULL."""
    return nan_as_null(spark.read.schema(CREDIT_SCHEMAS[table]).parquet(table_path(data_dir, table)))


def ingest_credit_tables(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write the tables, typed, as a new version below ``root``, with the rows
    that lack a key in its ``quarantine`` (under their table's name).

    Readers find the version once all of it is written. The report counts the
    input, and reads the other two numbers back from what was written. Rows are
    never deduplicated."""
    version = f"{root}/{uuid.uuid4().hex}"
    for table, keys in REQUIRED_KEYS.items():
        df = read_declared(spark, data_dir, table)
        bad = reduce(lambda a, b: a | b, [col(k).isNull() for k in keys])
        df.filter(~bad).write.parquet(f"{version}/{table}")
        (df.filter(bad).select(F.lit(table).alias("table_name"), F.to_json(F.struct(*df.columns)).alias("row"))
         .write.mode("append").parquet(f"{version}/quarantine"))
    publish(spark, root, version)

    def counts(read, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            read(table).agg(F.count(F.lit(1)).alias(name)).select(F.lit(table).alias("table_name"), name)
            for table in REQUIRED_KEYS
        ])

    quarantined = read_current(spark, root, "quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    report = counts(lambda table: read_declared(spark, data_dir, table), "rows_read").join(
        counts(lambda table: read_current(spark, root, table), "rows_written"), "table_name")
    return report.join(quarantined, "table_name", "left").fillna(0, ["rows_quarantined"])


def credit_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copy of the credit tables and a quarantine; a rerun replaces what readers find."""
    return ingest_credit_tables(spark, data_dir, f"{output_root(spark)}/credit_raw_ingest")
