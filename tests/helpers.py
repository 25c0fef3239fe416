"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["responses", "id_lines", "play_ids", "apple_ids", "play_documents", "apple_documents",
          "play_tombstones", "apple_tombstones", "play_prices", "spider_progress"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(tables_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    return Counter(tuple(norm(x) for x in row) for row in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only={only_a}\nsql-only={only_b}"


RESPONSE_SCHEMA = ("response_id bigint, request_id string, kind string, app_ids array<string>, country string, "
                   "language string, url string, http_status int, body string, fetched_at timestamp")

PREFIX = ")]}'\n\n"


def response(response_id, kind, body, app_ids=("com.example.a",), request_id="r1", country="us",
             http_status=200, url="/x", fetched_at=None):
    fetched_at = fetched_at or dt.datetime(2026, 3, 2, 0, 0, response_id % 60)
    return (response_id, request_id, kind, list(app_ids), country, "en", url, http_status, body, fetched_at)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def payload(values: dict) -> list:
    """A null-padded positional payload holding ``values`` at their index paths."""
    root: list = []
    for path, value in values.items():
        node = root
        steps = [int(s) for s in path.split(".")]
        for i, step in enumerate(steps):
            while len(node) <= step:
                node.append(None)
            if i == len(steps) - 1:
                node[step] = value
            else:
                if node[step] is None:
                    node[step] = []
                node = node[step]
    return root


def play_body(entries) -> str:
    """A batch response body from (payload, slot) pairs; payload None stays JSON null."""
    import json
    rows = [["wrb.fr", "Ws7gDc", None if p is None else (p if isinstance(p, str) else json.dumps(p)),
             None, None, None, slot] for p, slot in entries]
    return PREFIX + json.dumps(rows)
