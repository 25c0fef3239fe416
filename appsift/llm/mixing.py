"""Interleaving sources so that every stretch of the output holds the target weights.

Each source is cut into blocks of documents.  As in proportionate-fair
scheduling, block ``j`` of a source with weight ``w`` may not come before slot
``floor(j / w)`` and must come before slot ``ceil((j + 1) / w)``; taking the
released block with the earliest deadline keeps every source within one block
of its share at all times.  Weights are exact fractions, so nothing drifts.

The schedule is worked out in many stretches at once.  Which blocks come before
a slot depends only on those released within the longest window before it, so a
stretch starts from any even share that far back and finds the same order as
a run from the beginning.  When a source ends, a new phase begins, in which the others go
on by their own weights; so every document is placed exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appsift.sources.tables import read_table

BLOCK_DOCUMENTS = 8
#: Source sizes to this power are the default weights, which lifts small sources.
FLATTENING = 0.5
#: Documents are numbered in groups of about this many.
GROUP_ROWS = 20_000
#: Slots scheduled by one call; more where a source is so rare that its windows are longer.
STRETCH_SLOTS = 100_000
UNKNOWN = "unknown"


@dataclass
class Phase:
    """Slots in which the same sources take part; blocks and slots count from its beginning."""

    weights: dict[str, int]
    blocks: dict[str, int]
    placed: dict[str, int]
    base: int
    slots: int = 0

    @property
    def total(self) -> int:
        return sum(self.weights.values())

    @property
    def window(self) -> int:
        """No block has more slots between its release and its deadline."""
        return self.total // min(self.weights.values()) + 2

    def run(self, start: int, end: int) -> tuple[list[tuple[str, int]], dict[str, int]]:
        """The (source, block) of the slots from ``start`` to ``end``, and how many blocks each source has had.

        Ends early when no released block is left, which only happens in the last slot of a phase.
        """
        total, weights = self.total, self.weights
        now = max(0, start - self.window)
        done = {s: now * w // total for s, w in weights.items()}
        spare = now - sum(done.values())
        for s in [s for s, w in weights.items() if now * w % total][:spare]:
            done[s] += 1
        waiting = [(done[s] * total // w, s) for s, w in weights.items() if done[s] < self.blocks[s]]
        heapify(waiting)
        ready, order = [], []
        while now < end:
            while waiting and waiting[0][0] <= now:
                s = heappop(waiting)[1]
                heappush(ready, (-(-(done[s] + 1) * total // weights[s]), s))
            if not ready:
                break
            s = heappop(ready)[1]
            if now >= start:
                order.append((s, done[s]))
            done[s] += 1
            if done[s] < self.blocks[s]:
                heappush(waiting, (done[s] * total // weights[s], s))
            now += 1
        return order, done


def phases(blocks: dict[str, int], weights: dict[str, float]) -> list[Phase]:
    """One phase after the other, each until a source ends."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    unit = lcm(*(w.denominator for w in exact.values()))
    left, placed, found, base = dict(blocks), dict.fromkeys(blocks, 0), [], 0
    while left := {s: n for s, n in left.items() if n}:
        phase = Phase({s: int(exact[s] * unit) for s in sorted(left)}, left, dict(placed), base)
        last = min(-(-n * phase.total // phase.weights[s]) for s, n in left.items())
        _, done = phase.run(last, last)
        phase.slots = sum(done.values())
        found.append(phase)
        base += phase.slots
        left = {s: n - done[s] for s, n in left.items()}
        placed.update({s: placed[s] + n for s, n in done.items()})
    return found


def schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    """The place of every block: ``source, block, slot, phase, weight``; each source has its number of ``blocks``."""
    plan = phases(blocks, weights)
    sizes = [max(STRETCH_SLOTS, phase.window) for phase in plan]
    firsts = [0]
    for phase, size in zip(plan, sizes, strict=True):
        firsts.append(firsts[-1] - (-phase.slots // size))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                p = next(p for p in range(len(plan)) if number < firsts[p + 1])
                phase, start = plan[p], (number - firsts[p]) * sizes[p]
                order, _ = phase.run(start, min(start + sizes[p], phase.slots))
                share = {s: w / phase.total for s, w in phase.weights.items()}
                first = phase.base + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s for s, _ in order], pa.string()), pa.array([phase.placed[s] + j for s, j in order], pa.int64()),
                     pa.array(range(first, first + len(order)), pa.int64()), pa.array([p] * len(order), pa.int32()),
                     pa.array([share[s] for s, _ in order], pa.float64())], ["source", "block", "slot", "phase", "weight"])

    return spark.range(firsts[-1]).mapInArrow(stretches, "source string, block long, slot long, phase int, weight double")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with each row's place in the mixture; read it in the order of ``position``.

    Adds ``phase`` (it grows when a source ends), ``slot``, ``position`` and ``target_weight``
    (the source's share of the slots in that phase), replacing columns of those
    names.  Every row appears once, repeated rows too; which of several rows with the same ``doc_id`` and
    source comes first is open.  A null source counts as ``unknown``; sources without a given weight, or
    with none above zero, get the least one.  Texts play no part, so null and empty ones are placed like
    others.  An empty table stays empty.  The sources are few: their counts are gathered on the driver.
    """
    spark = docs.sparkSession
    docs = docs.drop("phase", "slot", "position", "target_weight")
    source = F.coalesce("source", F.lit(UNKNOWN))
    counts = {r["s"]: r["n"] for r in docs.groupBy(source.alias("s")).agg(F.count("*").alias("n")).collect()}
    if weights is None:
        weights = {s: n ** FLATTENING for s, n in counts.items()}
    given = {s: w for s, w in weights.items() if w > 0}
    weights = {s: given.get(s) or min(given.values(), default=1) for s in counts}
    places = schedule(spark, {s: -(-n // block) for s, n in counts.items()}, weights)

    groups = sum(counts.values()) // GROUP_ROWS + 1
    shuffled = F.xxhash64("doc_id", source)
    rows = docs.withColumns({"_mix_source": source, "_mix_hash": shuffled, "_mix_group": F.pmod(shuffled, F.lit(groups))})
    keys = ["_mix_source", "_mix_group"]
    before = Window.partitionBy("_mix_source").orderBy("_mix_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    sizes = sizes.select(*keys, "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_mix_start"))
    # Each group gets the places of its own blocks as one array, so the documents move only once, to be numbered.
    first, last = (F.floor(c / block) for c in (F.col("_mix_start"), F.col("_mix_start") + F.col("n") - 1))
    own = sizes.select(*keys, "_mix_start", F.explode(F.sequence(first, last)).alias("block"))
    own = own.join(places.withColumnRenamed("source", "_mix_source"), ["_mix_source", "block"])
    own = own.groupBy(*keys, "_mix_start").agg(
        F.sort_array(F.collect_list(F.struct("block", "slot", "phase", "weight"))).alias("_mix_places"))

    inside = Window.partitionBy(*keys).orderBy("_mix_hash", "doc_id")
    rows = rows.withColumn("_mix_number", F.row_number().over(inside) - 1).join(own, keys)
    number = F.col("_mix_start") + F.col("_mix_number")
    place = F.get("_mix_places", (F.floor(number / block) - F.floor(F.col("_mix_start") / block)).cast("int"))
    return rows.select(
        *(F.col(f"`{c}`") for c in docs.columns), place["phase"].alias("phase"), place["slot"].alias("slot"),
        (place["slot"] * block + number % block).alias("position"), place["weight"].alias("target_weight"))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which ``documents`` enter a mixture of their sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixed(docs)
