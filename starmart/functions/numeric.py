"""Numeric expressions: the two roundings, years parsing and experience bands.

Two different roundings are in use on purpose:

* stored measures are rounded to cents from the unrounded double, half to
  even on the scaled value (``rint(x * 100) / 100``), then typed as
  ``decimal(12,2)``;
* reported medians are rounded half away from zero to whole units, from an
  exact decimal where possible; doubles first pass through a wide decimal so
  that floating-point noise in the last place cannot flip a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Experience bands: upper bound of years (inclusive) and label, in order.
EXPERIENCE_BANDS = ((2, "Junior (0-2)"), (5, "Mid (3-5)"), (10, "Senior (6-10)"))
EXPERT_BAND = "Expert (11+)"
UNKNOWN = "Unknown"

# Phrases of the years-of-experience answer that are not numbers.
LESS_THAN_ONE_YEAR = "Less than 1 year"
MORE_THAN_FIFTY_YEARS = "More than 50 years"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_double(x: Column | str) -> Column:
    """The double rounded to cents, half to even on the scaled value."""
    return F.rint(_col(x) * F.lit(100.0)) / F.lit(100.0)


def round_cents(x: Column | str) -> Column:
    """A stored measure: cents rounding, typed decimal(12,2); NULL if it does not fit."""
    return cents_double(x).try_cast("decimal(12,2)")


def round_whole(x: Column | str) -> Column:
    """Round half away from zero to a whole number, as a long.

    Decimals round exactly. Doubles are first widened to decimal(38,6),
    which absorbs representation noise such as 100.49999999999999.
    """
    x = _col(x)
    return F.round(x.try_cast("decimal(38,6)"), 0).cast("long")


PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def years_from_text(c: Column | str, fail_on_junk: bool = True) -> Column:
    """Whole years of experience from the raw answer, as an int.

    ``Less than 1 year`` is 0, ``More than 50 years`` is 51, a number is
    truncated toward zero (``2.7`` gives 2), NULL stays NULL. Any other text
    fails the job when ``fail_on_junk``; otherwise it becomes NULL.
    """
    c = _col(c)
    # The cast alone would also take 5d, 5f and 0x1p3.
    d = F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
    valid = d.isNotNull() & (F.abs(d) < F.lit(2.0e9))
    if fail_on_junk:
        bad = F.raise_error(F.concat(F.lit("years of experience is not a number: "), c))
    else:
        bad = F.lit(None)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c == LESS_THAN_ONE_YEAR, F.lit(0))
        .when(c == MORE_THAN_FIFTY_YEARS, F.lit(51))
        .when(valid, d.cast("long").cast("int"))
        .otherwise(bad)
    )


def experience_band(years: Column | str) -> Column:
    """Band of a years value; NULL years fall in the Unknown band."""
    y = _col(years)
    out = F.when(y.isNull(), F.lit(UNKNOWN))
    for upper, label in EXPERIENCE_BANDS:
        out = out.when(y <= F.lit(upper), F.lit(label))
    return out.otherwise(F.lit(EXPERT_BAND))
