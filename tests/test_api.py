"""The API poll: what a transport gives, and what lands."""

import io
import socket
import urllib.error
import urllib.request
from email.message import Message

import pytest

from weatherline.sources.api import fetch_current_conditions, http_transport


class Canned(urllib.request.BaseHandler):
    """Answers in this process, so that no request leaves it."""

    def canned_open(self, request):
        if "slow" in request.full_url:
            raise urllib.error.URLError(socket.timeout("timed out"))
        status = 503 if "busy" in request.full_url else 200
        response = urllib.request.addinfourl(io.BytesIO(f"{request.full_url} {request.timeout}".encode()), Message(), request.full_url, status)
        response.msg = "canned"
        return response


def opened(url, timeout):
    return urllib.request.build_opener(Canned).open(url, timeout=timeout)


def test_success_http_error_and_timeout():
    params = {"latitude": "1.5,2", "timezone": "auto"}
    assert http_transport("canned://api", params, 30.0, opened) == (200, "canned://api?latitude=1.5,2&timezone=auto 30.0")
    with pytest.raises(urllib.error.URLError, match="timed out"):
        http_transport("canned://slow", params, 1.0, opened)

    def refused(url, timeout):
        raise urllib.error.HTTPError(url, 429, "Too many requests", Message(), io.BytesIO(b"wait"))

    assert http_transport("canned://api", params, 30.0, refused) == (429, "wait")


def test_each_request_lands_with_its_outcome(spark):
    def transport(url, params, timeout):
        if params["latitude"] == "3":
            raise TimeoutError("timed out")
        return (503, "busy") if params["latitude"] == "2" else (200, "[{}]")

    requests = spark.createDataFrame([(i, [i], str(i), "0", "x", "auto") for i in (1, 2, 3)],
                                     "group_no BIGINT, station_ids ARRAY<BIGINT>, latitudes STRING, longitudes STRING, current STRING, timezone STRING")
    landed = fetch_current_conditions(requests, "http://api.invalid", transport, poll_id=1, stations_per_poll=10)
    assert {r.request_id: (r.status, r.body, r.error) for r in landed.collect()} == {
        11: (200, "[{}]", None), 12: (503, "busy", "HTTP 503"), 13: (None, None, "TimeoutError: timed out")}
