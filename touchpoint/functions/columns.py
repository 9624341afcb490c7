"""Column expressions used across the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The medium values that mark unpaid traffic. Matching is exact: case and
# surrounding spaces count, so "Organic" is treated as paid.
UNPAID_MEDIA = ("organic",)

# CRM stage of a successful sale.
WON_STATUS = 142

RATIO_TYPE = T.DecimalType(20, 2)


def is_paid(medium: Column | str = "medium", unpaid: Iterable[str] = UNPAID_MEDIA) -> Column:
    """True for a paid visit: a non-null medium outside ``unpaid``."""
    col = F.col(medium) if isinstance(medium, str) else medium
    return col.isNotNull() & ~col.isin(*unpaid)


def exact_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` as an exact decimal, rounded once.

    The numerator is scaled by the integer ``factor`` before dividing, both
    sides are exact decimals, and the quotient is rounded to two places with
    halves away from zero (201/200 gives 1.01, -201/200 gives -1.01). A zero
    or null denominator, or a null numerator, gives null instead of failing.
    """
    num = (numerator.cast(T.DecimalType(20, 0)) * F.lit(factor)).cast(T.DecimalType(22, 2))
    quotient = F.try_divide(num, denominator.cast(T.DecimalType(20, 0)))
    return F.round(quotient, 2).cast(RATIO_TYPE)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock (NTZ) time.

    Built from the date and time-of-day fields, so no session time zone is
    involved: a time inside a daylight-saving gap keeps its own value.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )


def lag_micros(start: Column | str, end: Column | str) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def clean_tag(col: Column | str) -> Column:
    """A UTM tag trimmed of surrounding white space and lower-cased; empty is null."""
    c = F.col(col) if isinstance(col, str) else col
    cleaned = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def click_id(url: Column | str) -> Column:
    """The ad platform's click id: the first non-empty ``click_id`` parameter of a URL, as written; null if none."""
    found = F.regexp_extract(url, r"^[^?#]*\?(?:[^#]*?&)?click_id=([^&#]+)", 1)
    return F.when(found != "", found)


def page_path(url: Column | str) -> Column:
    """The path of a URL: scheme and host removed, query and fragment dropped.

    An empty remainder is "/". Case is kept.
    """
    c = F.col(url) if isinstance(url, str) else url
    no_query = F.regexp_replace(c, r"[?#].*$", "")
    no_host = F.regexp_replace(no_query, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "")
    return F.when(no_host == "", F.lit("/")).otherwise(no_host)
