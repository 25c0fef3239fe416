"""Settling apps from captures that arrive apart, with what is still open kept in the state store.

A capture is parsed once, when it arrives, into small events of one app's
attempt (its ``request_id``).  Open attempts wait in keyed state until their
missing parts arrive: the foreign prices of a paid Play app, or the other half
of an Apple lookup and privacy pair.  The first attempt that settles an app
counts, and its state is dropped.  A micro-batch therefore costs what its own
captures cost, however much has arrived before.

One popular app may hold a large share of all captures.  Its attempts are dealt
over ``SHARES`` keys, each of which lets one settled attempt through; a second
keyed step, which then sees few rows for any app, lets only the first pass.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from appsift.operators import apple as A
from appsift.operators import settle as S
from appsift.operators.prices import PRICE_COUNTRIES, PRIMARY_COUNTRY
from appsift.operators.responses import computed_once

# Ship this module's code with the processors, so Python workers need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARES = 16
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: ``part`` says what an event brings: the app's own capture ("app"), a country's price, or for Apple the answer
#: of a half ("lookup", "privacy") or what it holds of the app ("details", "labels").
EVENT = ["store", "app_id", "request_id", "part", "response_id", "pos", "fetched_at", "outcome", "price", "data"]
SETTLED = ("store string, app_id string, outcome string, request_id string, response_id long, fetched_at timestamp, "
           "prices string, data string")


def _event(df: DataFrame, store: str, part: Column, price: Column | None = None, data: Column | None = None,
           **changed: Column) -> DataFrame:
    """Rows of ``df`` as events; columns that it lacks are null, and ``pos`` is 0."""
    none = F.lit(None).cast("string")
    given = {"store": F.lit(store), "part": part, "price": none if price is None else price,
             "data": none if data is None else data, **changed}
    absent = {"pos": F.lit(0), "outcome": none}
    return df.select(*[(given.get(c) if c in given else F.col(c) if c in df.columns else absent[c]).alias(c) for c in EVENT])


def _price(country: Column) -> Column:
    return F.to_json(F.struct(country.alias("country"), "currency", "price", "original_price"), {"ignoreNullFields": "false"})


def play_events(responses: DataFrame) -> DataFrame:
    """Captures that may settle a Play app, and the foreign prices that paid ones wait for."""
    apps = computed_once(S.assembled_captures(responses)).withColumn("outcome", S.play_outcome(F.col("status"), F.col("error_source")))
    apps = apps.filter(F.col("app_id").isNotNull() & F.col("outcome").isin("scraped", "not_found") & ~S.lacks_currency())
    paid = F.coalesce(S.is_paid_record(), F.lit(False))
    us = _price(F.lit(PRIMARY_COUNTRY))
    apps = apps.select("*", "record.currency", "record.price", "record.original_price", "record.available").withColumn(
        "outcome", F.when((F.col("outcome") == "scraped") & paid, F.lit("paid")).otherwise(F.col("outcome")))
    apps = _event(apps, "play", part=F.lit("app"), price=F.when(F.col("available") & (F.col("outcome") == "paid"), us),
                  data=F.to_json("record", {"ignoreNullFields": "false"}))
    foreign = S.foreign_captures(responses).filter(F.col("app_id").isNotNull() & F.col("request_id").isNotNull())
    return apps.unionByName(_event(foreign, "play", part=F.col("country"), price=F.when(F.col("cause") == "ok", _price(F.col("country")))))


def apple_events(responses: DataFrame) -> DataFrame:
    """For every requested Apple app: whether each half answers for it, and its details and labels."""
    halves = A.summarize_responses(responses).filter("good and request_id is not null").withColumn("app_id", F.explode("requested"))
    answers = _event(halves, "apple", app_id=F.col("app_id").cast("string"), part=F.substring_index("kind", "_", -1),
                     outcome=F.when(F.array_contains("found", F.col("app_id")), F.lit("scraped")).otherwise(F.lit("not_found")))
    bodies = A.apple_bodies(responses, columns=("request_id", "fetched_at")).filter("request_id is not null")
    details = A.lookup_records(bodies.filter(F.col("kind") == "apple_lookup"))
    record = F.struct(*A.DOCUMENT_COLUMNS)
    details = _event(details, "apple", app_id=F.col("app_id").cast("string"), part=F.lit("details"),
                     data=F.to_json(record, {"ignoreNullFields": "false"}))
    labels = A.privacy_items(bodies.filter(F.col("kind") == "apple_privacy"))
    labels = _event(labels, "apple", app_id=F.col("app_id").cast("string"), part=F.lit("labels"),
                    data=F.to_json(A.labels_struct(F.col("labels_json")), {"ignoreNullFields": "false"}))
    return answers.unionByName(details).unionByName(labels).filter("app_id is not null")


def outcome_of(parts: dict[str, dict]) -> dict | None:
    """The settled attempt that ``parts`` (event fields by part) make up, or None while it is open."""
    app = parts.get("app")
    if app:
        if app["outcome"] != "paid":
            return {**app, "prices": "[]"}
        foreign = [parts.get(c) for c in PRICE_COUNTRIES]
        if not all(p and p["outcome"] == "scraped" for p in foreign):
            return None
        # Prices abroad count only for an app that is sold in the primary country.
        known = [p["price"] for p in [app, *foreign] if p["price"]] if app["price"] else []
        return {**app, "outcome": "scraped", "prices": f"[{','.join(known)}]"}
    lookup, privacy = parts.get("lookup"), parts.get("privacy")
    if not (lookup and privacy):
        return None
    if lookup["outcome"] == privacy["outcome"] == "scraped":
        details, labels = parts["details"]["data"], parts["labels"]["data"] or "null"
        return {**lookup, "prices": "[]", "data": f'{details[:-1]},"privacy_nutrition_labels":{labels}}}'}
    return {**lookup, "outcome": "not_found", "prices": "[]"}


def _order(attempt: dict) -> tuple[float, int]:
    return attempt["fetched_at"], attempt["response_id"]


class OpenAttempts(StatefulProcessor):
    """Gathers the parts of each attempt of an app; emits the earliest that settles it, once."""

    def init(self, handle) -> None:
        self.settled = handle.getValueState("settled", "yes boolean")
        self.open = handle.getMapState("open", "request_id string", "parts string")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        settled, attempts = self.settled.exists(), {}
        for row in rows:
            if settled:
                continue
            name = row.request_id or f"response {row.response_id}"
            if name not in attempts:
                known = self.open.getValue((name,)) if self.open.containsKey((name,)) else None
                attempts[name] = json.loads(known[0]) if known else {}
            new = {"request_id": row.request_id, "response_id": row.response_id, "pos": row.pos, "outcome": row.outcome,
                   "fetched_at": row.fetched_at.timestamp(), "price": row.price, "data": row.data}
            old = attempts[name].get(row.part)
            # An app's first usable capture settles it; of all other parts the latest counts.
            later = old is None or (new["response_id"], new["pos"]) > (old["response_id"], old["pos"])
            if old is None or (_order(new) < _order(old) if row.part == "app" else later):
                attempts[name][row.part] = new
        found = [a for a in map(outcome_of, attempts.values()) if a]
        if found:
            self.settled.update((True,))
            self.open.clear()
            first = min(found, key=_order)
            yield Row(store=key[0], app_id=key[1], outcome=first["outcome"], request_id=first["request_id"],
                      response_id=first["response_id"], fetched_at=datetime.fromtimestamp(first["fetched_at"], timezone.utc),
                      prices=first["prices"], data=first["data"])
            return
        for name, parts in attempts.items():
            self.open.updateValue((name,), (json.dumps(parts),))

    def close(self) -> None:
        pass


class FirstSettlement(StatefulProcessor):
    """Lets the first settlement of an app pass; apps of the initial state are settled already."""

    def init(self, handle) -> None:
        self.settled = handle.getValueState("settled", "yes boolean")

    def handleInputRows(self, key, rows: Iterator[Row], timer_values) -> Iterator[Row]:
        first = min(rows, key=lambda r: (r.fetched_at, r.response_id))
        if not self.settled.exists():
            self.settled.update((True,))
            yield first

    def handleInitialState(self, key, initial_state, timer_values) -> None:
        self.settled.update((True,))

    def close(self) -> None:
        pass


def settlements(responses: DataFrame, settled: DataFrame) -> DataFrame:
    """A stream of settled apps from a stream of captures, each app once.

    ``settled`` names the apps (``store``, ``app_id``) that are settled before
    the stream first starts.  Copies of a capture change nothing.  The state
    store must be RocksDB (``STATE_STORE``).
    """
    events = play_events(responses).unionByName(apple_events(responses)).withColumn(
        "share", F.pmod(F.xxhash64("request_id"), F.lit(SHARES)))
    attempts = events.groupBy("store", "app_id", "share").transformWithState(OpenAttempts(), SETTLED, "Append", "None")
    return attempts.groupBy("store", "app_id").transformWithState(
        FirstSettlement(), SETTLED, "Append", "None", settled.select("store", "app_id").groupBy("store", "app_id"))
