"""Column generators: each returns a Column evaluated on executors.

Every generator takes the cell coordinates ``(seed, column name, slice, row)``
and is repeatable from them (see ``draws``). Dates are relative to an explicit
``as_of`` day, never to the clock.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .draws import coin, draw, permuted, uniform_index, uniform_int
from .names import FIRST_NAMES, LAST_NAMES

DEFAULT_AS_OF = "2026-06-30"
DEFAULT_SEED = 42
# First day of the range of generated UTC midnights.
DAY_RANGE_START = "2013-01-01"
# Ten years back from as_of for generated dates and timestamps.
LOOKBACK_MONTHS = 120


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day, like Spark's ``add_months``."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def gen_int(seed: int, column: str, slice_col: Column, row_col: Column, lo: int = 100, hi: int = 1000) -> Column:
    """Uniform long in ``lo .. hi``, both included."""
    return uniform_int(seed, column, slice_col, row_col, lo, hi)


def gen_boolean(seed: int, column: str, slice_col: Column, row_col: Column) -> Column:
    """Fair coin."""
    return coin(seed, column, slice_col, row_col)


def gen_date(seed: int, column: str, slice_col: Column, row_col: Column, as_of=DEFAULT_AS_OF) -> Column:
    """A date from ``as_of`` minus 120 months to ``as_of``, both included."""
    end = to_date(as_of)
    start = add_months(end, -LOOKBACK_MONTHS)
    days = (end - start).days
    offset = uniform_index(seed, column, slice_col, row_col, days + 1).cast("int")
    return F.date_add(F.lit(start), offset)


def gen_timestamp(seed: int, column: str, slice_col: Column, row_col: Column, as_of=DEFAULT_AS_OF) -> Column:
    """A zoneless timestamp in whole seconds, from the midnight starting
    ``as_of`` minus 120 months to the midnight starting ``as_of``."""
    end = to_date(as_of)
    start = add_months(end, -LOOKBACK_MONTHS)
    seconds = (end - start).days * 86400
    offset = uniform_index(seed, column, slice_col, row_col, seconds + 1)
    base = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", offset, base)


def gen_day(seed: int, column: str, slice_col: Column, row_col: Column, as_of=DEFAULT_AS_OF,
            start=DAY_RANGE_START) -> Column:
    """A UTC midnight (zoned timestamp) from ``start`` to ``as_of``, both included."""
    first = to_date(start)
    end = to_date(as_of)
    days = (end - first).days
    if days < 0:
        raise ValueError("as_of precedes the first day")
    epoch = calendar.timegm(first.timetuple())
    offset = uniform_index(seed, column, slice_col, row_col, days + 1)
    return F.timestamp_seconds(F.lit(epoch).cast("long") + offset * F.lit(86400))


def gen_person_name(seed: int, column: str, slice_col: Column, row_col: Column) -> Column:
    """First and last name from invented lists, drawn independently, joined by one space."""
    first = F.array(*[F.lit(n) for n in FIRST_NAMES])
    last = F.array(*[F.lit(n) for n in LAST_NAMES])
    i = uniform_index(seed, column + "#first", slice_col, row_col, len(FIRST_NAMES)) + 1
    j = uniform_index(seed, column + "#last", slice_col, row_col, len(LAST_NAMES)) + 1
    return F.concat_ws(" ", F.element_at(first, i.cast("int")), F.element_at(last, j.cast("int")))


def gen_ordinal_key(row_col: Column, batch_size: int = 100_000) -> Column:
    """The row's zero-based position inside its batch, as undecorated decimal text."""
    return F.pmod(row_col.cast("long"), F.lit(int(batch_size))).cast("string")


def gen_unique_text(seed: int, column: str, number: Column, length: int | None = None) -> Column:
    """Hexadecimal text that no two row numbers share, at most ``length`` characters long."""
    digits = min(length or 15, 15)
    return F.lower(F.lpad(F.hex(permuted(seed, column, number, 4 * digits)), digits, "0"))


def hash_id(col: Column) -> Column:
    """Characters 51..64 of the lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.substring(F.sha2(col, 256), 51, 14)


def word_draw(seed: int, column: str, slice_col: Column, row_col: Column, vocab_size: int, k: int = 0) -> Column:
    """Index of the k-th dictionary word drawn for a cell."""
    return uniform_index(seed, f"{column}#w{k}", slice_col, row_col, vocab_size)


__all__ = [
    "DEFAULT_AS_OF", "DEFAULT_SEED", "add_months", "draw", "gen_boolean", "gen_date", "gen_day",
    "gen_int", "gen_ordinal_key", "gen_person_name", "gen_timestamp", "gen_unique_text", "hash_id", "to_date", "word_draw",
]
