"""Connected components of a link table, by alternating star contractions.

Every pass hangs all larger neighbours of a node on its smallest neighbour,
then all smaller ones. The table never grows, and after a few passes (their
number follows the logarithm of the longest chain) every node hangs on the
smallest node of its component. Links stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.common import stored


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("max(high)")).first())


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of all linked nodes."""
    low, high = F.least(a, b), F.greatest(a, b)
    stars = stored(links.where(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")).distinct(), "links")
    state = _state(stars)
    while state[0]:
        stars = stored(_hang_smaller(_hang_larger(stars)), "links")
        before, state = state, _state(stars)
        if before == state:
            break
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
