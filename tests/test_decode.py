"""Decoding, rejects, enrichment and encoding against the plain-Python rules."""

from __future__ import annotations

import json
import pytest
from expected import landed
from pyspark.sql import functions as F

from weatherline.operators.decode import parse_records
from weatherline.operators.decode import decode_messages, message_rejects
from weatherline.operators.enrich import enrich
from weatherline.schemas import MESSAGE_SCHEMA
from weatherline.sources.landed import read_messages


def _same(a, b) -> bool:
    return a == b or (a is None and b is None)


def test_each_record_counted_once(spark, odd):
    rows = landed(odd, "messages")
    distinct = {(r["topic"], r["partition"], r["offset"]) for r in rows}
    messages = read_messages(spark, odd)
    n_ok = decode_messages(messages).count()
    n_bad = message_rejects(messages).count()
    assert n_ok + n_bad == len(distinct) < len(rows)


def _message(value, key=b"X", offset=0):
    return (key, value, "t", 0, offset, None, 0)


def test_decode_plan_parses_once(spark, small):
    plan = decode_messages(read_messages(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_enrich_is_row_local(spark, small):
    df = enrich(decode_messages(read_messages(spark, small)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the record de-duplication shuffles by key (a single-split landing is
    # also spread round-robin over the cores).
    assert plan.count("Exchange hashpartitioning") == 1
    assert df.where(F.col("alert_level").isNull()).count() == 0


def test_text_after_a_document_is_no_json(spark):
    # Deliberately broken records and bodies.
    good = '{"city": "A", "timestamp": "2026-03-02T00:00:00+00:00", "x": 1, "x": 2}'
    texts = {good: None, good + " ": None, good + "}": "not_object", good + good: "not_object", good + " junk}": "not_object",
             good + ", " + good: "not_object", f"[{good}]": "not_object", good[:-1]: "not_object"}
    rows = [(None, t.encode(), "t", 0, i, None, 0) for i, t in enumerate(texts)]
    parsed = parse_records(spark.createDataFrame(rows, MESSAGE_SCHEMA)).orderBy("offset").collect()
    assert [r.reason for r in parsed] == list(texts.values())


def test_values_that_are_more_than_one_object_are_rejected(spark):
    # Made-up values that a lenient reader would take for an observation.
    good = '{"city":"A","timestamp":"2026-03-02T00:00:00Z","temperature_c":NaN}'
    bad = [good + more for more in (',"x":1', f',"value":{good}', "}", "]", f",{good}", "],", f'],"x":[{good}', " x")] + [f"[{good}]", "null", "1", '"a"']
    values = [*bad, good, f"\ufeff {good}\n"]
    rows = spark.createDataFrame([(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)], MESSAGE_SCHEMA)
    assert {r.offset: r.reason for r in message_rejects(rows).collect()} == dict.fromkeys(range(len(bad)), "not_object")
    assert [r.seq for r in decode_messages(rows).orderBy("seq").collect()] == [len(bad), len(bad) + 1]
