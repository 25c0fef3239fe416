"""Ranking the nodes of a link graph by the share of a random walk that reaches them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appsift.operators.frontier import stored_by

DAMPING = 0.85
#: Greatest error of a score, as a share of it.
TOLERANCE = 2e-4


def link_rank(edges: DataFrame) -> DataFrame:
    """The score (PageRank) of every node on an edge ``src`` to ``dst``, and ``n_lists``, its edges in.

    Repeated edges count once; self-links and edges with a null end don't.  A
    node without edges out passes its score on to all nodes alike.

    The score is a sum of shares, one for each length of the walk.  A share is
    made from the one before by an operation without negative terms.  So once
    every node's share has shrunk by a factor between ``low`` and ``high``, all
    later ones do too, and what is left of the sum lies between two multiples
    of the last share.  The loop ends when that range is narrow for every node;
    the middle of the range is added.  Where links run in circles the factors
    may never settle: then it ends when all that is left is less than the error
    allowed for the smallest score, after a number of steps that grows with the
    logarithm of the number of nodes.
    """
    edges = stored_by(edges.filter("src is not null and dst is not null and src != dst").distinct(), "src")
    nodes = edges.groupBy(F.col("src").alias("app_id")).agg(F.count("*").alias("n_out")).join(
        edges.groupBy(F.col("dst").alias("app_id")).agg(F.count("*").alias("n_lists")), "app_id", "full")
    nodes = stored_by(nodes, "app_id")
    n = nodes.count()
    start = (1 - DAMPING) / max(n, 1)
    now = nodes.withColumn("share", F.lit(start)).withColumn("score", F.lit(start))
    stuck = start * nodes.filter("n_out is null").count()
    left, rest = 1.0, 0.0
    while n:
        received = now.join(edges, F.col("app_id") == F.col("src")).groupBy("dst").agg(F.sum(F.col("share") / F.col("n_out")).alias("received"))
        share = DAMPING * (F.coalesce("received", F.lit(0.0)) + stuck / n)
        now = now.join(received, F.col("app_id") == F.col("dst"), "left").select(
            "app_id", "n_out", "n_lists", F.col("share").alias("before"), share.alias("share"), (F.col("score") + share).alias("score"))
        now = now.checkpoint(eager=True)
        factor = F.when(F.col("before") > 0, F.col("share") / F.col("before"))
        found = now.agg(F.min(factor).alias("low"), F.max(factor).alias("high"), F.max(F.col("share") / F.col("score")).alias("largest"),
                        F.coalesce(F.sum(F.when(F.col("n_out").isNull(), F.col("share"))), F.lit(0.0)).alias("stuck")).first()
        stuck, left = found.stuck, left * DAMPING
        if found.high < 1:
            least, most = (f / (1 - f) for f in (found.low, found.high))
            rest = (least + most) / 2
            if (most - least) / 2 * found.largest <= TOLERANCE:
                break
        if left * DAMPING <= TOLERANCE * start:
            rest = 0.0
            break
        now = now.drop("before")
    return now.select("app_id", (F.col("score") + rest * F.col("share")).alias("score"),
                      F.coalesce("n_lists", F.lit(0)).cast("long").alias("n_lists"))
