"""Spans of text as Spark columns: ``kind``, ``start`` and ``end`` in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


def overlaps(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether any of ``spans`` shares a character with the text from one place to another."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts, furthest = [s for s, _ in ordered], list(accumulate((e for _, e in ordered), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return test


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column, order: Callable[[Column], Column]) -> Column:
    """``kind:start:end`` of all spans, comma-joined in the order of ``order(span)``."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(order(s).alias("order"), s.alias("span"))))
    parts = F.transform(ordered, lambda x: F.concat_ws(":", x["span"]["kind"], x["span"]["start"], x["span"]["end"]))
    return F.array_join(parts, ",")


def kind_number(span: Column, kinds: list[str]) -> Column:
    """The place of a span's kind in a list; kinds that are not in it come last."""
    place = F.array_position(F.array(*[F.lit(k) for k in kinds]), span["kind"])
    return F.when(place > 0, place).otherwise(len(kinds) + 1)
