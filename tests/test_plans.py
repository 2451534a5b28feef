"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from weatherline.operators.storms import storm_events
from weatherline.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_city_pick_limits_before_the_shuffle(spark, small):
    plan = _plan(reports.latest_per_city(spark, small))
    # A partial WindowGroupLimit sits below the exchange on city.
    below = plan.split("Exchange hashpartitioning(city", 1)[1]
    assert "WindowGroupLimit" in below


@pytest.mark.parametrize("name", ["message_decode", "enrich", "current_weather", "history_window",
                                  "kpi_summary", "hourly_city_summary", "reading_anomalies",
                                  "alert_episodes", "response_flatten", "duplicate_messages"])
def test_reports_run_without_python(spark, small, name):
    plan = _plan(getattr(reports, name)(spark, small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_aggregations_combine_before_exchanging(spark, small):
    for name in ["hourly_city_summary", "weather_code_counts", "approx_temperature_quantiles",
                 "station_poll_success"]:
        plan = _plan(getattr(reports, name)(spark, small))
        assert re.search(r"(HashAggregate|ObjectHashAggregate)\(keys=.*functions=\[partial_", plan), name


def test_multi_pass_jobs_parse_once(spark, small):
    for name in ["reading_anomalies", "alert_episodes", "kpi_summary"]:
        plan = _plan(getattr(reports, name)(spark, small))
        assert "from_json" not in plan and "FileScan parquet" not in plan, name


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(reports.top_message_cities(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas == ["value:binary,topic:string,partition:int,offset:bigint"]


def test_storms_are_not_gathered_in_the_driver(spark):
    reports_of_storms = spark.range(40).selectExpr("id * 1.0D as latitude", "id * 2.0D as longitude", "95 as weather_code",
                                                   "timestamp_seconds(id * 1800) as timestamp")
    plan = _plan(storm_events(reports_of_storms))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
