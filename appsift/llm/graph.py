"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appsift.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a, b``): ``node, root``.

    Alternately hangs every node's larger and smaller neighbours on its smallest
    one, until each component is a star; this takes a number of rounds that grows with
    the logarithm of the longest path.  Each round is written out.
    """
    ordered = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state, before = written(ordered, "components"), None
    while True:
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        state = written(smaller.select("e.*").filter("a <> b").distinct(), "components")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = state.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        before = now
