"""Column builders for price text: first number, currency symbol, tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First number in a price text: digits with comma groups and an optional
# fraction, e.g. 'KSh 1,250.50 neg.' -> '1,250.50'.
NUMBER_PATTERN = r"([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"

# Price tier bounds in base currency (KES), lower bound inclusive.
TIER_BOUNDS = ((5_000, "budget"), (50_000, "economy"), (500_000, "mid_range"),
               (5_000_000, "premium"))
TIER_TOP = "luxury"

BASE_CURRENCY = "KES"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of a double.

    The double is first read as a decimal with 9 fraction digits, so a
    product such as 606275 * 0.051 rounds as the decimal 30920.025 does.
    Amounts too large for that are rounded as doubles.
    """
    return F.coalesce(F.round(x.try_cast("decimal(38,9)"), digits).cast("double"), F.round(x, digits))


def price_amount(text: Column | str) -> Column:
    """First number of a price text as a double; NULL when there is none."""
    num = F.regexp_replace(F.regexp_extract(_c(text), NUMBER_PATTERN, 1), ",", "")
    return num.try_cast("double")


def price_amount_legacy(text: Column | str) -> Column:
    """Older cleaning: keep digits, dots and commas, drop commas, read it all."""
    kept = F.regexp_replace(F.regexp_replace(_c(text), r"[^0-9.,]", ""), ",", "")
    return F.when(kept.rlike(r"^[0-9]+(\.[0-9]+)?$"), kept.try_cast("double"))


def has_digit(text: Column | str) -> Column:
    return F.coalesce(_c(text).rlike("[0-9]"), F.lit(False))


def price_symbol(text: Column | str) -> Column:
    """Text before the first digit, trimmed of blanks."""
    return F.trim(F.regexp_extract(_c(text), r"^([^0-9]*)", 1))


def price_tier(base: Column | str) -> Column:
    b = _c(base)
    expr = None
    for bound, name in TIER_BOUNDS:
        expr = F.when(b < bound, F.lit(name)) if expr is None else expr.when(b < bound, F.lit(name))
    return expr.when(b.isNotNull(), F.lit(TIER_TOP))
