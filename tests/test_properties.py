"""Properties: rounding equals Python's on any double; results ignore partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weatherline.functions import format_tenths, round_tenths
from weatherline.plans import reports


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12),
                min_size=1, max_size=200))
def test_round_tenths_equals_python_round(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_tenths(F.col("x")).alias("r"), format_tenths(F.col("x")).alias("t")).collect()
    for r in rows:
        assert r.r == round(r.x, 1)
        assert r.t == f"{r.x:.1f}"


def _fingerprint(df):
    from pyspark.sql import types as T
    cols = [F.unix_micros(df[f.name]) if isinstance(f.dataType, T.TimestampType) else df[f.name]
            for f in df.schema.fields]
    rows = [tuple(r) for r in df.select(cols).collect()]
    return sorted(rows, key=lambda row: tuple((v is None, v if v is not None else 0) for v in row))


def test_results_do_not_depend_on_partitioning(spark, odd):
    names = ["kpi_summary", "latest_per_city", "reading_anomalies", "alert_episodes", "hourly_city_summary",
             "duplicate_messages", "top_message_cities"]
    before = {n: _fingerprint(getattr(reports, n)(spark, odd)) for n in names}
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        after = {n: _fingerprint(getattr(reports, n)(spark, odd)) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for n in names:
        if n == "hourly_city_summary":
            assert len(before[n]) == len(after[n])
            for a, b in zip(before[n], after[n]):
                assert a[:3] == b[:3] and a[4:] == b[4:]
                assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) <= 1e-9 * max(1.0, abs(a[3]))
        else:
            assert before[n] == after[n], n
