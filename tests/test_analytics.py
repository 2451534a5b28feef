"""Summaries, data-quality reports and ordered scans against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math
import statistics

import pytest

from weatherline.operators import sequences
from weatherline.operators.decode import decode_messages
from weatherline.operators.enrich import enrich
from weatherline.plans import reports
from weatherline.sources.landed import read_messages

RANK = {"normal": 0, "advisory": 1, "warning": 2, "severe": 3}


def _episodes_and_transitions(enriched):
    per = collections.defaultdict(list)
    for r in enriched:
        per[r["city"]].append(r)
    episodes, transitions = set(), set()
    for city, rows in per.items():
        rows.sort(key=lambda r: r["seq"])
        prev, run = None, []
        for r in rows + [None]:
            alert = r is not None and r["alert_level"] != "normal"
            if alert:
                run.append(r)
            elif run:
                episodes.add((city, run[0]["seq"], run[-1]["seq"], run[0]["timestamp"], run[-1]["timestamp"],
                              len(run), max((x["alert_level"] for x in run), key=RANK.get)))
                run = []
            if r is None:
                break
            if (prev is None and r["alert_level"] != "normal") or (prev is not None and prev != r["alert_level"]):
                transitions.add((r["partition"], r["seq"], prev, r["alert_level"]))
            prev = r["alert_level"]
    return episodes, transitions


def test_scans_never_window_a_whole_city(spark, small):
    df = enrich(decode_messages(read_messages(spark, small)))
    plan = sequences.alert_episodes(df, 4096)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_bucket" in line or "city" not in line.split("[", 2)[-1] for line in windows)
