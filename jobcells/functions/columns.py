"""Column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double sum that lands this close to a half is treated as exactly that half,
# so that the result does not depend on the order in which partial sums arrive.
HALF_TOLERANCE = 1e-6


def half_even_count(x: Column | str, tolerance: float = HALF_TOLERANCE) -> Column:
    """Round a double to a whole count, halves to even (12.5 -> 12, 13.5 -> 14).

    Sums of fractional head counts are order dependent in their last bits; a
    value within ``tolerance`` of a half rounds as that half would.
    """
    x = F.col(x) if isinstance(x, str) else x
    half = F.floor(x) + F.lit(0.5)
    snapped = F.when(F.abs(x - half) <= F.lit(tolerance), half).otherwise(x)
    return F.bround(snapped, 0).cast("long")


def establishment_id(account: Column | str, unit: Column | str) -> Column:
    """Establishment id: state account number followed by reporting unit, a null part read as ''."""
    return F.concat_ws("", account, unit)


def monthly_jobs_share(m1: Column | str, m2: Column | str, m3: Column | str, divisor: float = 12.0) -> Column:
    """A quarter's contribution to the annual average: (m1 + m2 + m3) / 12.

    Null when any month is null, so a quarter with a missing month adds no jobs
    (its wages still count).  ``divisor=3`` gives the quarter's own mean.
    """
    m1, m2, m3 = (F.col(c) if isinstance(c, str) else c for c in (m1, m2, m3))
    return (m1 + m2 + m3) / F.lit(divisor)


def edition_for_year(year: Column | str, editions: Iterable[int]) -> Column:
    """Industry classification edition for a data year.

    A year uses the latest edition not after it; years before the first
    edition use the first one.  ``editions`` is the handful of edition years
    of the industry tree, so the lookup is a CASE expression, not a join.
    """
    year = F.col(year) if isinstance(year, str) else year
    eds = sorted(set(int(e) for e in editions))
    if not eds:
        raise ValueError("the industry tree has no editions")
    expr = F.lit(eds[0])
    for e in eds[1:]:
        expr = F.when(year >= F.lit(e), F.lit(e)).otherwise(expr)
    return expr.cast("int")


def government_code(own_code: Column | str, lvl: Column | str) -> Column:
    """Synthetic industry code of government ownership ``d`` at a level.

    Level 1 is '1001' for every government ownership, so they merge; deeper
    levels are '0' followed by ``d`` repeated ``lvl - 1`` times ('03', '033', ...).
    """
    own_code = F.col(own_code) if isinstance(own_code, str) else own_code
    lvl = F.col(lvl) if isinstance(lvl, str) else lvl
    return F.when(lvl == 1, F.lit("1001")).otherwise(F.concat(F.lit("0"), F.repeat(own_code, lvl - 1)))


# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_withheld_number(text: Column | str, withheld: str = "(D)") -> Column:
    """Census count text to a number: '(D)' (withheld) -> null, '1,234' -> 1234.

    Commas are removed and surrounding white space ignored; anything else that
    is not a number becomes null.
    """
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.regexp_replace(text, ",", ""), r"^\s+|\s+$", "")
    numeric = cleaned.rlike(NUMBER_PATTERN)
    return F.when((text != F.lit(withheld)) & numeric, cleaned.cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either is null or the divisor is 0."""
    return F.try_divide(num, den)
