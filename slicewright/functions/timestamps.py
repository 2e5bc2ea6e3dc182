"""Arithmetic on zoneless timestamps that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (zoneless timestamps), computed
    from calendar fields, so a session time zone with daylight saving cannot
    shift the result."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    hours = (F.hour(end) - F.hour(start)).cast("long")
    minutes = (F.minute(end) - F.minute(start)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), end) - F.date_part(F.lit("SECOND"), start)
    return (
        days * F.lit(86_400_000_000)
        + hours * F.lit(3_600_000_000)
        + minutes * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )
