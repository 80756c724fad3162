"""Column expressions shared by every job; all of them stay JVM-side."""

from starmart.functions.text import (
    MISSING_TOKENS,
    null_missing,
    split_list,
    strip_ws,
)
from starmart.functions.numeric import (
    experience_band,
    round_cents,
    round_whole,
    years_from_text,
)

__all__ = [
    "MISSING_TOKENS",
    "null_missing",
    "split_list",
    "strip_ws",
    "experience_band",
    "round_cents",
    "round_whole",
    "years_from_text",
]
