"""Text cleaning expressions.

Raw exports mark missing answers with a family of tokens, and labels carry
stray Unicode whitespace (tabs, newlines, no-break and ideographic spaces)
that Spark's ``trim`` does not remove. These helpers express both rules as
built-in column functions so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that a CSV export uses for a missing field; an exact, untrimmed,
# case-sensitive match turns the value into NULL.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN",
    "-nan", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
)

# Every character with the Unicode property White_Space. Trimming these is
# several times faster than a regular expression that looks for them.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_missing(c: Column | str) -> Column:
    """NULL for a missing token, the value unchanged otherwise."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; a whitespace-only value becomes ''."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_list(c: Column | str, sep: str = ";") -> Column:
    """Split a separated list, strip each entry, drop empty entries, keep order.

    NULL input gives NULL; callers treat it as an empty list.
    """
    return F.array_remove(F.transform(F.split(_col(c), re.escape(sep)), strip_ws), "")
