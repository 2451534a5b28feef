"""Polling the current-conditions web API from executors.

Each request batch (see :func:`weatherline.operators.responses.request_batches`)
becomes one HTTP GET, made inside ``mapInPandas`` so requests spread over the
executors; the number of partitions caps concurrent calls. The raw body is
landed as received, with the status or the error text, and parsed later: the
API answers "as of now", so a re-run task must not re-fetch what was landed.

The transport is a parameter: a function ``(url, params, timeout) -> (status,
body)`` that raises on network failure. ``http_transport`` uses the standard
library; ``offline_transport`` fails every call, for hosts without network.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherline.schemas import API_RESPONSE_SCHEMA

DEFAULT_TIMEOUT_S = 30.0

Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float, opener: Callable = urllib.request.urlopen) -> tuple[int, str]:
    """GET ``url`` with ``params``; returns (status, body) even for HTTP errors.

    ``opener`` takes a URL and a timeout; give the ``open`` method of an
    ``OpenerDirector`` for proxies, authentication or other handlers.
    """
    full = f"{url}?{urllib.parse.urlencode(params, safe=',')}"
    try:
        with opener(full, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def offline_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    raise ConnectionError("network access is disabled on this host")


def _fetch_batches(transport: Transport, url: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                params = {"latitude": row.latitudes, "longitude": row.longitudes,
                          "current": row.current, "timezone": row.timezone}
                requested_at = dt.datetime.now(dt.timezone.utc)
                status, body, error = None, None, None
                try:
                    status, body = transport(url, params, timeout)
                    if not 200 <= int(status) <= 299:
                        error = f"HTTP {status}"
                except Exception as err:  # any failure lands as an error row
                    error = f"{type(err).__name__}: {err}"
                out.append({"request_id": int(row.group_no), "station_ids": list(row.station_ids),
                            "requested_at": pd.Timestamp(requested_at), "status": status,
                            "body": body, "error": error})
            frame = pd.DataFrame(out, columns=API_RESPONSE_SCHEMA.fieldNames())
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return run


def fetch_current_conditions(requests: DataFrame, url: str, transport: Transport = http_transport,
                             timeout: float = DEFAULT_TIMEOUT_S,
                             poll_id: int = 0, stations_per_poll: int = 1 << 20) -> DataFrame:
    """One landed response row per request batch (columns of ``api_responses``).

    ``request_id`` is ``poll_id * stations_per_poll + group_no`` so that the
    ids of successive polls never collide.
    """
    spread = requests.repartition(F.col("group_no"))
    landed = spread.mapInPandas(_fetch_batches(transport, url, timeout), API_RESPONSE_SCHEMA)
    return landed.withColumn("request_id", F.col("request_id") + F.lit(poll_id * stations_per_poll))
