"""Zone-less time arithmetic gives the same answers in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketflow.functions.dates import elapsed_days, elapsed_fractional_days, iso_weekday


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_elapsed_time_ignores_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            (dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 15, 2, 45)),
            (dt.datetime(2021, 3, 28, 1, 30), dt.datetime(2021, 3, 28, 3, 30)),
            (dt.datetime(2021, 3, 14, 23, 0), dt.datetime(2021, 3, 15, 1, 0)),
            (dt.datetime(2021, 3, 15, 1, 0), dt.datetime(2021, 3, 14, 23, 0)),
        ]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            elapsed_days(F.col("a"), F.col("b")).alias("d"),
            elapsed_fractional_days(F.col("a"), F.col("b")).alias("f"),
            iso_weekday(F.col("a")).alias("w"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r["d"] for r in got] == [1, 0, 0, 0]
    expected = [1 + 15 / 1440, 2 / 24, 2 / 24, -2 / 24]
    assert all(abs(r["f"] - e) < 1e-12 for r, e in zip(got, expected))
    assert [r["w"] for r in got] == [7, 7, 7, 1]
