"""Scalar helpers shared by the jobs: basket limits, text keys and UTC calendar columns.

Everything here is a plain Python value or a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default pair budget of the original reducer: Java's Integer.MAX_VALUE.
DEFAULT_MAX_PAIRS = 2147483647

# Characters stripped from both ends of a reducer input line: everything at or below U+0020,
# which is what Java's String.trim removes (tabs and carriage returns included).
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

MICROS_PER_DAY = 86_400_000_000


def max_basket_size(max_pairs: int) -> int:
    """Largest basket size L whose pair count L(L-1)/2 fits in ``max_pairs``.

    0 -> 1, 6 -> 4, 500 -> 32, 780 -> 40, 2147483647 -> 65536. A negative budget is rejected.
    """
    if max_pairs is None or int(max_pairs) < 0:
        raise ValueError(f"max_pairs must be a non-negative integer, got {max_pairs!r}")
    return (math.isqrt(8 * int(max_pairs) + 1) + 1) // 2


def max_basket_size_col(max_pairs: Column) -> Column:
    """Column form of :func:`max_basket_size` for a column of pair budgets."""
    x = max_pairs.cast("long")
    root = F.floor(F.sqrt(x * 8 + 1))
    # floor(sqrt) in double can be one off for huge inputs; correct it with exact integer checks.
    root = F.when(root * root > x * 8 + 1, root - 1).otherwise(root)
    root = F.when((root + 1) * (root + 1) <= x * 8 + 1, root + 1).otherwise(root)
    return F.when(x < 0, F.lit(None)).otherwise(((root + 1) / 2).cast("long")).cast("long")


def pairs_of(n: Column) -> Column:
    """n(n-1)/2 as a long: the number of position pairs of a basket of n rows."""
    n = n.cast("long")
    return (n * (n - 1) / 2).cast("long")


def as_text(c: Column | str) -> Column:
    """Decimal text of a key; string comparison of it is UTF-8 byte order, so '10' < '9'."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def strip_control(c: Column | str) -> Column:
    """Remove every character at or below U+0020 from both ends of a string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, CONTROL_EDGES, "")


def norm_label(c: Column | str) -> Column:
    """Trim white space at both ends and lower-case: how free-text labels are compared."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+\z", ""))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date, independent of the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of ``spark.sql.session.timeZone``."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_week_monday(ts: Column | str) -> Column:
    """The Monday (UTC) that starts the ISO week holding a timestamp. 1970-01-01 was a Thursday."""
    days = utc_day_number(ts)
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))
