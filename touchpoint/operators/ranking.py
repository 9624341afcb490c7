"""Top-1 per group, planned so that hot keys are cut before the shuffle.

``row_number() = 1`` over a window is planned by Spark as a partial
``WindowGroupLimit`` on each map partition, then the exchange, then a final
one: a key holding a third of all rows sends at most one row per map
partition through the shuffle, the same effect as a map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each group of ``keys`` in ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(window)).filter(F.col("_rn") == 1).drop("_rn")
