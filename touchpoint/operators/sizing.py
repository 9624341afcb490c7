"""Keeping tasks small as the tables grow: enough partitions, and fewer rows before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.functions.membership import possibly_among

#: Rows of a large table that one task sorts or groups. A visit with all its columns takes about 300 bytes.
ROWS_PER_TASK = 1_000_000
#: Size of the filter that ``visits_of`` broadcasts: 8 MB, whatever the tables hold.
VISITOR_BITS = 1 << 26


def tasks_for(table: DataFrame) -> int:
    """How many tasks a shuffle of the whole table needs: the session's number, or more for a large table."""
    usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-table.count() // ROWS_PER_TASK))


def dealt_out(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` partitioned by ``keys`` if that takes more tasks than the session's shuffles have, else unchanged.

    Groupings, windows and joins by these keys, or by more columns, then
    need no other shuffle and work in tasks of bounded size.
    """
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys) if tasks > usual else rows


def in_ranges(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` partitioned by ranges of ``keys``, in more parts than usual if ``tasks`` asks for them."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(tasks, *keys) if tasks > usual else rows.repartitionByRange(*keys)


def visits_of(visits: DataFrame, visitors: DataFrame) -> DataFrame:
    """The visits, or other rows, whose ``visitor_id`` is in ``visitors``.

    Few visitors ever become leads. A filter of fixed size drops most other
    visits where they are read, so that a large table is not shuffled and
    sorted whole for the join that decides.
    """
    near = possibly_among(visits, "visitor_id", visitors, "_possible", VISITOR_BITS).filter("_possible").drop("_possible")
    return near.select(*visits.columns).join(visitors, "visitor_id", "left_semi")
