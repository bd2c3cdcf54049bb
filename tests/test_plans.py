"""Physical plans keep the properties the jobs rely on at scale."""

import os

import pytest

from userseg.plans import asker_reports, queries


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["tag_profiles", "asker_user_features", "invalid_user_values", "dump_line_report", "questions"]
)
def test_scans_read_only_the_line_and_stay_in_the_jvm(spark, base, name):
    df = getattr(queries, name)(spark, base)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert "ReadSchema: struct<value:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_each_line_is_parsed_once(spark, base):
    plan = _plan(queries.tag_profiles(spark, base))
    assert plan.count("from_xml(") == 1


def test_filters_on_attributes_do_not_test_the_line_again(spark, base):
    plan = _plan(queries.extract_tags(spark, base))
    assert plan.count("RLIKE(value") == _plan(queries.ingest_posts(spark, base)).count("RLIKE(value")


def test_profiles_aggregate_map_side(spark, base):
    plan = _plan(queries.tag_profiles(spark, base))
    assert "partial_sum" in plan


def test_cluster_tags_parse_the_dump_once(spark, base, monkeypatch):
    scans = []
    read = queries.post_lines
    monkeypatch.setattr(queries, "post_lines", lambda *a: scans.append(1) or read(*a))
    asker_reports.cluster_askers_tags(spark, base)
    assert len(scans) == 1
