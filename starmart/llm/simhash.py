"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles. Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits; a document's component is everything it reaches.

Search: ``max_bits`` differing bits touch at most that many of the eight
fingerprint bytes, so a linked pair shares at least ``8 - max_bits`` bytes at
their positions. An inverted index lists the fingerprints by their bytes at
certain positions. Single bytes would give lists that grow with the corpus,
so a posting's key holds the bytes of several positions, from a family of
position sets of which every choice of ``8 - max_bits`` positions contains
one. Inside a posting list the shared positional bytes of a pair are tallied,
pairs below the guaranteed number fall away, and the bits of the others are
compared.

Only distinct fingerprints are searched. A posting list returns enough links
to connect what belongs together, not every pair of a group, and a list
longer than ``POSTING_BLOCK`` is split into blocks that are compared two by
two in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.tables import keep_rows, row_key, stored, width

HASH_SEED = 42
POSTING_BLOCK = 20_000
KEY_BYTES = 3  # positions in a posting's key, where max_bits allows as many
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_POSITION = (np.arange(8, dtype=np.int64) * 256)[None, :]


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number; 0 if it has no words."""
    words = (text or b"").lower().split()  # on bytes: A-Z, and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype("<u8"))
    places = hashes.view(np.uint8).reshape(-1, 8) + _POSITION
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(2 * counts > len(hashes), axis=1, bitorder="little").ravel().view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``row_key`` of every document."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    fingerprint = F.arrow_udf(of, "long")
    return docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"), row_key().alias("row_key"))


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``8 - max_bits`` positions contain one of them.

    Takes a set unless those already taken leave no choice of positions uncovered.
    """
    shared = 8 - max_bits
    size = min(KEY_BYTES, shared)
    open_choices = {frozenset(c) for c in combinations(range(8), shared)}
    taken = []
    while open_choices:
        best = max(combinations(range(8), size), key=lambda s: sum(c.issuperset(s) for c in open_choices))
        taken.append(best)
        open_choices = {c for c in open_choices if not c.issuperset(best)}
    return taken


def _postings(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint and position set: ``key`` and ``fingerprint``."""
    keys = []
    for number, places in enumerate(position_sets(max_bits)):
        mask = sum(0xFF << 8 * p for p in places)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    return prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")


def _split_long_lists(postings: DataFrame) -> DataFrame:
    """Add ``block``: lists of more than POSTING_BLOCK entries go to several pairs of blocks."""
    long_lists = stored(
        postings.groupBy("key").count().where(F.col("count") > POSTING_BLOCK).withColumn(
            "blocks", F.ceil(F.col("count") / POSTING_BLOCK)
        ),
        "long-lists",
    )
    if long_lists.isEmpty():
        return postings.withColumn("block", F.lit(0).cast("long"))
    return (
        postings.join(long_lists.select("key", "blocks"), "key", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
        .select("key", "fingerprint", "own", "blocks", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
        .withColumn("block", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
        .select("key", "fingerprint", "block")
    )


def _near(one: np.uint64, many: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``many`` share enough positional bytes with ``one`` and differ in few bits."""
    apart = many ^ one
    tally = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = tally >= 8 - max_bits
    near[near] = np.bitwise_count(apart[near]) <= max_bits
    return near


def connect(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one list exactly as all its near pairs would.

    Walks from one fingerprint to its near ones; what is reached needs no
    further comparison among itself, so a dense group costs little.
    """
    links, rest = [], prints
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        while front and len(rest):
            near = _near(front.pop(), rest, max_bits)
            if near.any():
                found = rest[near]
                links += zip(repeat(root), found, strict=False)
                front += list(found)
                rest = rest[~near]
    return links


def _link_lists(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links from posting lists that arrive sorted by key and block, across batches."""
    held = np.empty((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        starts = np.flatnonzero(np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
        held = rows[:, starts[-1] :]
        yield _links_of(rows, starts, max_bits)
    if held.shape[1] > 1:
        yield _links_of(held, np.array([0, held.shape[1]]), max_bits)


def _links_of(rows: np.ndarray, bounds: np.ndarray, max_bits: int) -> pa.RecordBatch:
    prints, sizes = rows[2].view(np.uint64), np.diff(bounds)
    # Most lists have two entries: compare those in one go.
    twos = bounds[:-1][sizes == 2]
    near = np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= max_bits
    links = [np.stack([prints[twos], prints[twos + 1]], axis=1)[near]]
    for k in np.flatnonzero(sizes > 2):
        if found := connect(prints[bounds[k] : bounds[k + 1]], max_bits):
            links.append(np.array(found, np.uint64))
    pairs = np.concatenate(links).view(np.int64)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``-``b`` that connect distinct fingerprints as all pairs within ``max_bits`` do."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7: beyond that no byte need be shared")
    postings = _split_long_lists(_postings(prints, max_bits))
    n = width(prints.sparkSession)
    dealt = postings.select("key", "block", "fingerprint").repartition(n, "key", "block")
    ordered = dealt.sortWithinPartitions("key", "block")
    return ordered.mapInArrow(lambda batches: _link_lists(batches, max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprint and component of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``,
    ``root`` (the component's smallest fingerprint as a long) and ``row_key``.

    component_id is the smallest doc_id reached over links, the document's own
    included. A text without words (NULL and empty too) has fingerprint zero
    and is linked like any other. NULL ids are never the smallest one unless a
    component has no other.
    """
    marked = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints.select("fingerprint"), max_bits))
    rooted = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    placed = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(placed, "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "root",
        "row_key",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id."""
    own = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = own.groupBy("root").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.count(F.lit(1)).alias("n_rows")
    )
    return keep_rows(docs, stored(chosen, "kept-documents"))
