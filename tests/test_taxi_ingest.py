import datetime as dt

import pytest

from featurewright.plans.taxi.ingest import ingest_trips
from featurewright.sources.versions import read_current

HEADER = "id,vendor_id,pickup_datetime,{}passenger_count,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,store_and_fwd_flag"
PLACE = "1,-73.9,40.7,-73.8,40.8"


# The trips are made up for the test.
@pytest.fixture()
def files(tmp_path):
    train = tmp_path / "train.csv"
    train.write_text("\n".join([
        HEADER.format("dropoff_datetime,") + ",trip_duration",
        f"id1,1,2016-03-13 02:30:00,2016-03-13 02:40:00.5,{PLACE},Y,600",
        f"id2,2,2016-02-30 08:00:00,2016-03-01 08:10:00,{PLACE},N,600",
        f"id3,2,,2016-03-01 08:10:00,{PLACE},N,600",
        f"id4,two,2016-03-01 08:00:00,2016-03-01 08:10:00,{PLACE},N,600",
        f"id5,2,2016-03-01,2016-03-01 08:10:00,{PLACE},N,600",
        f"id6,2,2016-03-01 08:00:00,soon,{PLACE},y,600",
        "id7,2",
    ]) + "\n")
    test = tmp_path / "test.csv"
    test.write_text(HEADER.format("") + f"\nid8,1,2016-06-30 23:59:59,{PLACE},N\n")
    return str(train), str(test)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_keep_their_digits_and_bad_lines_are_set_aside(spark, files, tmp_path, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        root = str(tmp_path / "out")
        rows = {row.id: row for row in ingest_trips(spark, *files, root).collect()}
        bad = {row.id: row.reason for row in read_current(spark, root, "quarantine").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert set(rows) == {"id1", "id6", "id8"} and set(bad) == {"id2", "id3", "id4", "id5", "id7"}
    assert bad["id3"] == "no pickup time" and bad["id2"] == bad["id5"] == "pickup time is no date and time"
    assert rows["id1"].pickup_datetime == dt.datetime(2016, 3, 13, 2, 30)
    assert rows["id1"].dropoff_datetime == dt.datetime(2016, 3, 13, 2, 40, 0, 500_000)
    assert rows["id1"].pickup_date == dt.date(2016, 3, 13) and rows["id1"].store_and_fwd_flag
    assert rows["id6"].dropoff_datetime is None and not rows["id6"].store_and_fwd_flag
    assert rows["id8"].split == "test" and rows["id8"].trip_duration is None and rows["id8"].vendor_id == 1


def test_rerun_replaces(spark, files, tmp_path):
    root = str(tmp_path / "out")
    ingest_trips(spark, *files, root)
    assert ingest_trips(spark, *files, root).count() == 3
