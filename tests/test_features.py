import pytest
from pyspark.sql import functions as F

from helpers import USER_LINES, lines_df
from userseg import config
from userseg.functions.values import days_before, number_or_null
from userseg.operators import features as feat
from userseg.sources import dump


def _users(spark, lines=USER_LINES):
    return dump.ingest_users(lines_df(spark, lines))


def _points(spark, mask, method=None):
    cols = config.mask_attributes(mask)
    pts = feat.mask_points(_users(spark), mask)
    if method:
        pts = feat.scale_features(pts, cols, method=method)
    return {r["id"]: tuple(r[c] for c in cols) for r in pts.collect()}


def test_numbers(spark):
    texts = ["1e3", "NaN", "Infinity", "1,024", "12.5", "15", "-3", "+5", ".5", "abc", "", "1d", "0x10", "1e999", "-"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r["v"]: r["n"] for r in df.select("v", number_or_null(F.col("v")).alias("n")).collect()}
    assert got == {
        "1e3": 1000.0, "NaN": None, "Infinity": None, "1,024": None, "12.5": 12.5, "15": 15.0, "-3": -3.0,
        "+5": 5.0, ".5": 0.5, "abc": None, "": None, "1d": None, "0x10": None, "1e999": None, "-": None,
    }


def test_days_before(spark):
    texts = ["2016-12-25T10:00:00.000", "2016-12-24", "2017-01-05T00:00:00.000", "2011-02-30T00:00:00.000",
             "2016-13-45T00:00:00.000", "2016", "2017-1-5", "yesterday", "", "2016-02-29T00:00:00.000"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = {r["v"]: r["d"] for r in df.select("v", days_before(F.col("v")).alias("d")).collect()}
    assert got["2016-12-25T10:00:00.000"] == 0
    assert got["2016-12-24"] == 1
    assert got["2017-01-05T00:00:00.000"] == -11
    assert got["2016-02-29T00:00:00.000"] == 300
    for bad in ["2011-02-30T00:00:00.000", "2016-13-45T00:00:00.000", "2016", "2017-1-5", "yesterday", ""]:
        assert got[bad] is None


def test_mask_features_and_unkeyed_rows(spark):
    assert _points(spark, "100110") == {
        "101": (1.0, 0.0, 0.0), "102": (101.0, 50.0, 10.0), "103": (200.0, 100.0, 40.0), "104": (51.0, 0.0, 0.0)
    }
    assert _points(spark, "011000") == {
        "101": (1.0, 0.0), "102": (3069.0, 10.0), "103": (366.0, -7.0), "104": (0.0, 0.0)
    }


def test_scaling_divides_by_max(spark):
    got = _points(spark, "100110", method="max")
    assert got["101"] == (0.0, 0.0, 0.0)
    assert got["102"] == (0.5, 0.5, 0.25)
    assert got["103"] == pytest.approx((0.995, 1.0, 1.0))
    assert got["104"] == (0.25, 0.0, 0.0)
    # An all-zero feature (DownVotes of keyed users) scales to 0.0, not NaN.
    got = _points(spark, "100011", method="max")
    assert got["102"] == (0.5, 0.25, 0.0)
    assert got["103"] == pytest.approx((0.995, 1.0, 0.0))


def test_range_scaling(spark):
    got = _points(spark, "100110", method="range")
    assert got["101"] == (0.0, 0.0, 0.0)
    assert got["103"] == (1.0, 1.0, 1.0)
    assert got["102"] == pytest.approx((100 / 199, 0.5, 0.25))


def test_bounds_count_defaulted_zeros_of_keyed_users_only(spark):
    pts = feat.mask_points(_users(spark), "100110")
    b = feat.collect_bounds(pts, config.mask_attributes("100110"))
    assert b == [(1.0, 200.0), (0.0, 100.0), (0.0, 40.0)]


def test_invalid_values_report(spark):
    lines = ['<row Id="1" Reputation="abc" Views="12.5" UpVotes="NaN" CreationDate="2016" LastAccessDate="" AccountId="1" />',
             '<row Id="2" DownVotes="1,024" CreationDate="2011-02-30T00:00:00.000" />']
    got = sorted((tuple(r) for r in feat.invalid_values(_users(spark, lines)).collect()), key=str)
    assert got == sorted([
        ("1", "CreationDate", "2016"), ("1", "Reputation", "abc"), ("1", "UpVotes", "NaN"),
        (None, "CreationDate", "2011-02-30T00:00:00.000"), (None, "DownVotes", "1,024"),
    ], key=str)


def test_repeated_keys(spark):
    a = '<row Id="1" AccountId="7" />'
    lines = [a, a, '<row Id="2" AccountId="7" />', '<row Id="3" AccountId="007" />', '<row Id="4" AccountId="8" />']
    recs = dump.parse_records(lines_df(spark, lines), ("AccountId",), keep_line=True)
    assert [tuple(r) for r in feat.repeated_keys(recs).collect()] == [("7", 3, 2)]
