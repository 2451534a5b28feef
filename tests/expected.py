"""The landed test tables as plain rows, and what the plain-Python rules make of them."""

from __future__ import annotations

import os
import pyarrow.parquet as pq

_CACHE: dict = {}


def landed(folder: str, table: str) -> list[dict]:
    key = (folder, table)
    if key not in _CACHE:
        _CACHE[key] = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return _CACHE[key]
