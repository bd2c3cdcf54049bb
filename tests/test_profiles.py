import pytest

from helpers import POST_LINES, lines_df
from userseg.operators import kmeans, profiles
from userseg.sources import dump
from userseg import config


def _posts(spark, lines=POST_LINES):
    return dump.ingest_posts(lines_df(spark, lines))


def test_summed_flags_and_profiles(spark):
    flags = profiles.question_flags(_posts(spark))
    counts = {r["id"]: (r["n_questions"], r["s0"], r["s1"], r["s2"]) for r in profiles.asker_counts(flags, 3).collect()}
    assert counts == {
        "1": (3, 1.0, 1.0, 1.0), "2": (1, 0.0, 1.0, 1.0), "3": (1, 0.0, 0.0, 0.0),
        "5": (1, 1.0, 0.0, 0.0), "6": (1, 0.0, 0.0, 0.0),
    }
    prof = {r["id"]: (r["p0"], r["p1"], r["p2"]) for r in profiles.tag_profiles(_posts(spark)).collect()}
    assert prof["1"] == pytest.approx((100 / 3, 100 / 3, 100 / 3))
    assert prof["2"] == (0.0, 50.0, 50.0)
    assert prof["3"] == (0.0, 0.0, 0.0)
    assert prof["5"] == (100.0, 0.0, 0.0)


def test_extract_tags_keeps_order_and_repeats(spark):
    tags = {r["id"]: r["tags"] for r in profiles.question_tags(_posts(spark)).collect() if r["id"] == "2"}
    assert tags["2"] == ["java", "php", "php"]


def test_percent_shares_sum_to_100_or_zero(spark):
    shares = profiles.question_shares(profiles.question_flags(_posts(spark)), 3).collect()
    for r in shares:
        total = r["p0"] + r["p1"] + r["p2"]
        assert total == pytest.approx(100.0) or total == 0.0


def test_equal_proportions_are_one_distinct_profile(spark):
    # Made-up askers: "a" asks scala+java+php once, "b" asks each of them twice.
    lines = [
        '<row Id="1" OwnerUserId="a" Tags="&lt;scala&gt;&lt;java&gt;&lt;php&gt;" />',
        '<row Id="2" OwnerUserId="b" Tags="&lt;scala&gt;&lt;java&gt;&lt;php&gt;" />',
        '<row Id="3" OwnerUserId="b" Tags="&lt;scala&gt;&lt;java&gt;&lt;php&gt;" />',
        '<row Id="4" OwnerUserId="c" Tags="&lt;rust&gt;" />',
        '<row Id="5" OwnerUserId="d" />',
    ]
    prof = profiles.tag_profiles(_posts(spark, lines))
    distinct = {r["id"]: r["n"] for r in kmeans.distinct_vectors(prof, ["p0", "p1", "p2"]).collect()}
    assert distinct == {"a": 2, "c": 2}
