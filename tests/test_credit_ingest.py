import os

from pyspark.sql import functions as F

from featurewright.plans.credit import ingest as I
from featurewright.sources.versions import read_current


def test_ingest_quarantines_rows_without_keys(spark, sf01, tmp_path):
    # Copy the small tables and add made-up rows that lack their keys.
    data = str(tmp_path / "tables")
    for table in I.REQUIRED_KEYS:
        df = spark.read.parquet(os.path.join(sf01, f"{table}.parquet"))
        if table == "bureau":
            bad = df.limit(2).withColumn("SK_ID_BUREAU", F.lit(None).cast("long"))
            df = df.unionByName(bad)
        if table == "installments_payments":
            df = df.unionByName(df.limit(3).withColumn("SK_ID_PREV", F.lit(None).cast("long")))
        df.write.parquet(f"{data}/{table}.parquet")
    out = str(tmp_path / "out")
    got = {r["table_name"]: r for r in I.ingest_credit_tables(spark, data, out).collect()}
    assert got["bureau"]["rows_quarantined"] == 2
    assert got["installments_payments"]["rows_quarantined"] == 3
    for r in got.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_quarantined"]
    assert read_current(spark, out, "quarantine").count() == 5
    # A rerun over fewer rows replaces what readers find.
    spark.read.parquet(f"{data}/bureau.parquet").limit(7).write.parquet(f"{data}/less/bureau.parquet")
    for table in set(I.REQUIRED_KEYS) - {"bureau"}:
        spark.read.parquet(f"{data}/{table}.parquet").limit(1).write.parquet(f"{data}/less/{table}.parquet")
    again = {r["table_name"]: r for r in I.ingest_credit_tables(spark, f"{data}/less", out).collect()}
    assert again["bureau"]["rows_read"] == 7 and read_current(spark, out, "applications").count() == 1
