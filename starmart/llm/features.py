"""Document fingerprints from improbable features.

A feature is a window of bytes. How rare its entropy is among all windows of
the corpus ranks it, rarest first. A window is selected when it is the best
ranked of enough of the stretches around it, so features spread over the
text and a local change touches only those near it. The selected features go
into a chain of Bloom filters, a new one whenever one is full. Two
fingerprints are as alike as their filters' common bits exceed what chance
would give, from 0 (nothing shared) to 1 (equal).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32  # bytes in a feature
STRETCH = 32  # neighbouring windows among which one is the best
VOTES = 8  # stretches that a selected window leads at least
LEVELS = 1024  # steps of entropy that are told apart
WEAK_ENTROPY = 0.4  # windows below this share of the highest entropy rank last
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5  # bits that a feature sets
BLOCK_BYTES = 1 << 20  # texts whose bytes are scanned together
REMEMBERED = 20_000  # fingerprints a worker keeps, as copies are common

_COUNTS = np.arange(WINDOW + 1)
_MASS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 1024).astype(np.int64)  # c log c, exact in sums
_STEP = np.diff(_MASS)
_FAR = np.int64(1) << 62


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte.

    When a window moves on by a byte, only the counts of the byte that leaves
    and the one that enters change, so its sum of c log c follows from how
    often each byte occurs among its next and its last neighbours.
    """
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[d:] == data[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    change = _STEP[before]
    change[WINDOW:] -= _STEP[after[:-WINDOW]]
    mass = np.cumsum(change)[WINDOW - 1 :]
    return (_MASS[WINDOW] - mass) * (LEVELS - 1) // _MASS[WINDOW]


def _blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in blocks: the first one's number, the joined bytes, and where each text starts and ends."""
    at = 0
    while at < len(texts):
        first, size, block = at, 0, []
        while at < len(texts) and (size < BLOCK_BYTES or not block):
            # A text shorter than a window is filled up, so that it has one.
            block.append(texts[at].ljust(WINDOW, b"\0") if texts[at] else b"")
            size += len(block[-1])
            at += 1
        yield first, np.frombuffer(b"".join(block), np.uint8), np.cumsum([0, *map(len, block)])


def _inside(edges: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which positions start a run of ``length`` that stays within one text."""
    change = np.zeros(size + 1, np.int64)
    whole = np.diff(edges) >= length
    np.add.at(change, edges[:-1][whole], 1)
    np.add.at(change, edges[1:][whole] - length + 1, -1)
    return np.cumsum(change)[:size] > 0


def count_levels(texts: list[bytes]) -> np.ndarray:
    """How many windows of some texts have each entropy level."""
    total = np.zeros(LEVELS, np.int64)
    for _, data, edges in _blocks(texts):
        if len(data):
            levels = _levels(data)
            total += np.bincount(levels[_inside(edges, WINDOW, len(levels))], minlength=LEVELS)
    return total


def rarity(docs: DataFrame) -> np.ndarray:
    """The rank of each entropy level, the rarest among all texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            total += count_levels([t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()])
        yield pa.record_batch([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    counted = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n"))
    counts = np.zeros(LEVELS, np.int64)
    for row in counted.collect():  # one row per level
        counts[row.level] = row.n
    weak = np.arange(LEVELS) < WEAK_ENTROPY * LEVELS
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), counts, weak))] = np.arange(LEVELS)
    return ranks


def _select(data: np.ndarray, edges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the selected features of the texts in a block start."""
    levels = _levels(data)
    n = len(levels)
    order = ranks[levels] << 40 | np.arange(n)  # of equal ranks the leftmost leads
    order[~_inside(edges, WINDOW, n)] = _FAR
    best, span = order.copy(), 1
    while span < STRETCH:
        best[: n - span] = np.minimum(best[: n - span], best[span:])
        span *= 2
    led = best[_inside(edges, WINDOW + STRETCH - 1, n)] & (1 << 40) - 1
    chosen = np.bincount(led, minlength=n) >= VOTES
    # The best window of the whole text is always taken, so every text has one.
    starts = edges[:-1][np.diff(edges) > 0]
    chosen[np.minimum.reduceat(order, starts) & (1 << 40) - 1] = True
    return np.flatnonzero(chosen)


def fingerprints(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text; an empty text has none."""
    found = []
    for _, data, edges in _blocks(texts):
        if not len(data):
            found += [b""] * (len(edges) - 1)
            continue
        places = _select(data, edges, ranks)
        words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places].view("<u8")
        hashes = np.full(len(places), 0x9E3779B97F4A7C15, np.uint64)
        for column in words.T:
            hashes = (hashes ^ column) * np.uint64(0xFF51AFD7ED558CCD)
            hashes ^= hashes >> np.uint64(32)
        text = np.searchsorted(edges, places, "right") - 1
        # A feature that a text repeats counts once, where it comes first.
        kept = np.sort(_first_of_each(text, hashes))
        text, hashes = text[kept], hashes[kept]
        sizes = np.bincount(text, minlength=len(edges) - 1)
        filters = -(-sizes // FILTER_FEATURES)
        first_filter = np.cumsum(filters) - filters
        number = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
        bits = np.zeros((filters.sum(), FILTER_BITS), bool)
        row = first_filter[text] + number // FILTER_FEATURES
        for k in range(HASHES):
            bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) & FILTER_BITS - 1] = True
        packed = np.packbits(bits, axis=1)
        found += [packed[a : a + n].tobytes() for a, n in zip(first_filter, filters, strict=True)]
    return found


def _first_of_each(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order = np.lexsort((hashes, text))
    new = np.r_[True, (text[order][1:] != text[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])]
    return np.minimum.reduceat(order, np.flatnonzero(new))


def likeness(one: bytes, other: bytes) -> float:
    """How alike two fingerprints are.

    Each filter of the shorter chain is held against its best match in the
    other; common bits count as far as they exceed chance.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    short, long = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other)), key=len)
    ones, others = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long))
    total = 0.0
    for bits, n in zip(short, ones, strict=True):
        common = np.bitwise_count(long & bits).sum(axis=1, dtype=np.int64)
        chance = n * others / FILTER_BITS
        total += max(0.0, ((common - chance) / (np.minimum(n, others) - chance)).max())
    return min(1.0, total / len(short))


_remembered: dict[tuple[int, bytes], bytes] = {}


def fingerprint_column(ranks: np.ndarray):
    """A column function: text to its fingerprint in hex digits; a NULL counts as empty."""

    def of(texts: pa.Array) -> pa.Array:
        table = hash(ranks.tobytes())
        plain = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        keys = [(table, xxhash.xxh3_128_digest(t)) for t in plain]
        new = {k: t for k, t in zip(keys, plain, strict=True) if k not in _remembered}
        made = dict(zip(new, (f for f in fingerprints(list(new.values()), ranks)), strict=True))
        found = [made.get(k) if k in made else _remembered[k] for k in keys]
        if len(_remembered) > REMEMBERED:
            _remembered.clear()
        _remembered.update(made)
        return pa.array([f.hex() for f in found], pa.string())

    return F.arrow_udf(of, "string")


def _likeness_of(ones: pa.Array, others: pa.Array) -> pa.Array:
    pairs = zip(ones.to_pylist(), others.to_pylist(), strict=True)
    return pa.array([likeness(bytes.fromhex(a or ""), bytes.fromhex(b or "")) for a, b in pairs], pa.float64())


def likeness_column(one, other):
    """The likeness of two columns of fingerprints; a NULL counts as that of an empty text."""
    return F.arrow_udf(_likeness_of, "double")(one, other)
