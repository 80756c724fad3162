"""Finding secrets: passwords and tokens in assignments, access keys, hex strings, random strings.

Strict patterns give the base spans. Beside them, every long run of key
characters is judged by two character models, one of random strings and one
of ordinary identifiers: each knows how often one character follows another.
A run whose characters are far likelier under the first is a span of the
kind ``random``. The models learn from labelled runs of all documents: runs
that the strict patterns catch are random, and other runs made of nothing but
words, short numbers and separators are ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import SPANS, Span, count_kind, kind_number, overlaps, spans_text

KINDS = ["assign", "access", "hex"]
RANDOM = "random"
LEAST_RATIO = 12.0  # log-likelihood ratio from which a run counts as random
BACK_OFF = 5.0
MORE_PER_CHARACTER = 0.25  # and how much of it each character must give on average

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_WORDS = re.compile(
    r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]{1,4}+|[+/_=-]|(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z0-9]))++"
)
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_PLACE = np.zeros(128, np.int64)
_PLACE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of the strict patterns that are long enough."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _steps(run: str) -> np.ndarray:
    """Each character of a run with the next one, as a cell of a table of the alphabet."""
    places = _PLACE[np.frombuffer(run.encode(), np.uint8)]
    return places[:-1] * len(ALPHABET) + places[1:]


def runs(text: str, base: list[Span]) -> Iterator[tuple[int, str, bool]]:
    """Long runs of key characters: start, text, and whether a base span touches it."""
    touched = overlaps(base)
    for m in _RUN.finditer(text):
        yield m.start(), m[0], touched(*m.span())


def learn_models(docs: DataFrame) -> np.ndarray:
    """For each pair of characters, how much likelier it is in random strings (log ratio).

    All documents are counted, as secrets may be in very few of them. Each
    character's followers are counted on top of BACK_OFF ones that are spread
    like all characters of the model. If either model has no run to learn from,
    all ratios are 0.
    """
    size = len(ALPHABET) ** 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size), np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                for _, run, is_random in runs(text, base_spans(text)):
                    if is_random or _WORDS.fullmatch(run):
                        np.add.at(seen[int(is_random)], _steps(run), 1)
        cells = np.flatnonzero(seen.ravel())
        yield pa.record_batch([pa.array(cells), pa.array(seen.ravel()[cells])], names=["cell", "n"])

    texts = docs.where("text is not null").select("text")
    counts = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    seen = np.zeros(2 * size)
    for row in counts.collect():  # at most two rows for each pair of characters
        seen[row.cell] = row.n
    seen = seen.reshape(2, len(ALPHABET), len(ALPHABET))
    if not seen.any(axis=(1, 2)).all():
        return np.zeros(size)
    overall = seen.sum(axis=1, keepdims=True) + 1
    spread = BACK_OFF * overall / overall.sum(axis=2, keepdims=True)
    ordinary, random = np.log((seen + spread) / (seen.sum(axis=2, keepdims=True) + BACK_OFF)).reshape(2, size)
    return random - ordinary


def find_secrets(text: str, ratios: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The base spans of a text, and the runs beside them that look random."""
    base, more = base_spans(text), []
    for start, run, touched in runs(text, base):
        if not touched:
            ratio = ratios[_steps(run)].sum()
            if ratio >= max(LEAST_RATIO, MORE_PER_CHARACTER * len(run)):
                more.append((RANDOM, start, start + len(run)))
    return base, more


def secrets_column(ratios: np.ndarray):
    """A column function: text to ``base`` and ``more`` spans; a NULL text has none."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def of(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t or "", ratios) for t in texts.to_pylist()]
        named = [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in part] for part in both] for both in found]
        parts = [pa.array([both[k] for both in named], span) for k in (0, 1)]
        return pa.StructArray.from_arrays(parts, ["base", "more"])

    return F.arrow_udf(of, f"struct<base:{SPANS},more:{SPANS}>")


def by_start(span):
    return F.struct(span["start"], kind_number(span, KINDS), span["end"])


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts of base spans per kind, their digest, and all spans as text, for every document."""
    found = docs.select("doc_id", secrets_column(learn_models(docs))("text").alias("found")).select("doc_id", "found.*")
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base"), by_start), 256).alias("base_sha256"),
        spans_text(F.concat("base", "more"), by_start).alias("spans"),
    )
