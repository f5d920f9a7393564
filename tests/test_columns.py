"""Column expressions on small built rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from refinery.functions import constants as K
from refinery.functions.columns import (bin_label, combine_date_time, drop_columns, is_blank, is_int32_text,
                                        point_wkt, recode)


def test_age_bins_left_closed_and_bounded(spark):
    values = [-1.0, 0.0, 4.0, 4.9, 5.0, 99.0, 99.9, 100.0, None, math.nan]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(bin_label("x")).collect()]
    assert got == [None, "0-4", "0-4", "0-4", "5-9", "95-99", "95-99", None, None, None]


def test_integer_bins(spark):
    df = spark.createDataFrame([(1,), (50,), (32,)], "x BIGINT")
    assert [r[0] for r in df.select(bin_label("x", 0, 100, 5)).collect()] == ["0-4", "50-54", "30-34"]


def test_recode_is_exact(spark):
    df = spark.createDataFrame([("Male",), ("male",), ("Male ",), (None,), ("Other",)], "g STRING")
    assert [r[0] for r in df.select(recode("g", K.GENDER_CODES)).collect()] == ["M", None, None, None, "O"]


def test_meter_status_and_street_type(spark):
    flags = ["M", "T", "P", "L", "U", "X"]
    df = spark.createDataFrame([(f,) for f in flags], "f STRING")
    got = [r[0] for r in df.select(recode("f", K.METER_STATUS_DESCRIPTIONS)).collect()]
    assert got == [K.METER_STATUS_DESCRIPTIONS.get(f) for f in flags]
    df = spark.createDataFrame([("ON",), ("OFF",), ("on",), ("Off",)], "t STRING")
    assert [r[0] for r in df.select(recode("t", K.STREET_TYPE_DESCRIPTIONS)).collect()] == [
        "ON_STREET", "OFF_STREET", None, None]


def test_strict_drop(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a INT, b INT, `c d` INT")
    assert drop_columns(df, ["b"]).columns == ["a", "c d"]
    with pytest.raises(ValueError):
        drop_columns(df, ["B"])
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"])


def test_int32_text(spark):
    values = ["12", "+7", "-3", "1200A", "3.0", "", " 5", "2147483647", "2147483648", "N/A", None]
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r[0] for r in df.select(is_int32_text("s")).collect()]
    assert got == [True, True, True, False, False, False, False, True, False, False, False]


def test_blank_text(spark):
    df = spark.createDataFrame([("",), (" \t\r\n",), (" x ",), (None,)], "s STRING")
    assert [r[0] for r in df.select(F.coalesce(is_blank("s"), F.lit(None))).collect()] == [True, True, False, None]


def test_point_wkt(spark):
    rows = [(-93.2651, 44.9772), (None, 1.0), (-181.0, 0.0), (0.0, 90.5), (-120.5, 90.0)]
    df = spark.createDataFrame(rows, "lon DOUBLE, lat DOUBLE")
    got = [r[0] for r in df.select(point_wkt("lon", "lat")).collect()]
    assert got == ["POINT (-93.2651000 44.9772000)", None, None, None, "POINT (-120.5000000 90.0000000)"]


def test_combine_date_time(spark):
    rows = [("02/29/2020", "23:59"), ("02/30/2020", "10:00"), ("2/3/2020", "10:00"), ("01/01/2020", "24:00"),
            ("01/01/2020", None), ("12/31/2019", "00:00")]
    df = spark.createDataFrame(rows, "d STRING, t STRING")
    got = [r[0] for r in df.select(combine_date_time("d", "t").cast("string")).collect()]
    assert got == ["2020-02-29 23:59:00", None, None, None, None, "2019-12-31 00:00:00"]


def test_blank_profile_of_an_empty_table(spark):
    from refinery.plans.profiling import blank_profile

    empty = spark.createDataFrame([], "a STRING, b BIGINT")
    rows = {r.column_name: r for r in blank_profile(empty, "t").collect()}
    assert rows["a"].row_count == 0 and rows["a"].filled_fraction is None


def test_times_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("03/10/2019", "02:30"), ("02/30/2019", "02:30"), ("03/10/2019", "24:00")], "d string, t string")
        got = [r[0] for r in df.select(combine_date_time("d", "t").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2019-03-10 02:30:00", None, None]


def test_a_final_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "x string")
    assert [r[0] for r in df.select(is_int32_text("x")).collect()] == [True, False]
