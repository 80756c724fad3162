"""Exact de-duplication of documents with an index of live digests.

Texts are equal when they are identical after lower-casing A-Z. Every text
is reduced to the SHA-256 digest of that form. The index spreads the digests
over shards; a shard keeps a cuckoo filter in front of its digests. An
arriving digest that misses the filter is new; one that hits is looked up
among the shard's digests, so a false hit never merges two texts. Digests
can be inserted and deleted at any time. When a filter overflows, it is
rebuilt at twice the size from the stored digests.

Copies are counted per Arrow batch before they are shuffled, so a text that
makes up a third of the corpus reaches its shard as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import keep_rows, row_key, stored, width

SLOTS = 4  # fingerprints per bucket
MAX_KICKS = 200  # moves tried before a filter counts as full
ROWS_PER_SHARD = 250_000  # rows for which one more shard is opened
INDEX_SCHEMA = "shard int, digest binary, keep_id long, copies long, filter binary"
_FILTER, _ENTRY, _DELETE, _INSERT = range(4)  # the order in which a shard takes its rows


class CuckooFilter:
    """A set of digests with false positives but no false negatives, and deletion.

    A digest's 16-bit fingerprint lies in one of two buckets; each bucket can
    be told from the other one and the fingerprint alone.
    """

    def __init__(self, buckets: int = 1024, cells: bytes | None = None):
        self.cells = memoryview(bytearray(cells or buckets * SLOTS * 2)).cast("H")
        self.mask = len(self.cells) // SLOTS - 1  # the number of buckets is a power of two

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _slot(self, bucket: int, mark: int) -> int:
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.cells[i] == mark:
                return i
        return -1

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return self._slot(first, mark) >= 0 or self._slot(second, mark) >= 0

    def insert(self, digest: bytes) -> bool:
        """Add a digest; False when the filter is full and must be rebuilt larger."""
        mark, bucket, second = self._places(digest)
        for place in (bucket, second):
            if (free := self._slot(place, 0)) >= 0:
                self.cells[free] = mark
                return True
        for kick in range(MAX_KICKS):
            victim = bucket * SLOTS + kick % SLOTS
            mark, self.cells[victim] = self.cells[victim], mark
            bucket = self._other(bucket, mark)
            if (free := self._slot(bucket, 0)) >= 0:
                self.cells[free] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out a digest that was inserted."""
        mark, first, second = self._places(digest)
        slot = self._slot(first, mark)
        self.cells[slot if slot >= 0 else self._slot(second, mark)] = 0


class LiveDigests:
    """One shard of the index: a filter and the digests that it stands for."""

    def __init__(self):
        self.filter = CuckooFilter()
        self.content: dict[bytes, tuple[int | None, int]] = {}  # digest: (largest id, copies)

    def insert(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        if digest in self.filter and (held := self.content.get(digest)):
            largest = doc_id if held[0] is None else held[0] if doc_id is None else max(held[0], doc_id)
            self.content[digest] = (largest, held[1] + copies)
            return
        self.content[digest] = (doc_id, copies)
        if not self.filter.insert(digest):
            self.resize()

    def delete(self, digest: bytes) -> None:
        if digest in self.filter and digest in self.content:
            del self.content[digest]
            self.filter.delete(digest)

    def resize(self) -> None:
        buckets = self.filter.mask + 1
        full = True
        while full:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            full = not all(map(self.filter.insert, self.content))


def _digest(texts: pa.Array) -> pa.Array:
    # bytes.lower() changes A-Z only.
    return pa.array(
        [hashlib.sha256((t or b"").lower()).digest() for t in texts.cast(pa.binary()).to_pylist()], pa.binary()
    )


def with_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``row_key`` of every document; a NULL text counts as empty."""
    digest = F.arrow_udf(_digest, "binary")
    return docs.select("doc_id", digest(F.col("text")).alias("digest"), row_key().alias("row_key"))


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by("digest").aggregate([("doc_id", "max"), ("digest", "count")])
        yield from grouped.select(["digest", "doc_id_max", "digest_count"]).rename_columns(
            ["digest", "doc_id", "copies"]
        ).to_batches()


def _apply_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring the one shard in this partition up to date and return it."""
    shard, number = LiveDigests(), None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            number, digest, doc_id, copies, cells, change = row
            if change == _FILTER:
                shard.filter = CuckooFilter(cells=cells)
            elif change == _ENTRY:
                shard.content[digest] = (doc_id, copies)
            elif change == _DELETE:
                shard.delete(digest)
            else:
                shard.insert(digest, doc_id, copies)
    if number is None:
        return
    held = list(shard.content.items())
    for at in range(0, len(held), 50_000):
        part = held[at : at + 50_000]
        yield _index_rows(number, [d for d, _ in part], [v[0] for _, v in part], [v[1] for _, v in part], None)
    yield _index_rows(number, [None], [None], [None], shard.filter.cells.tobytes())


def _index_rows(number, digests, ids, copies, cells) -> pa.RecordBatch:
    n = len(digests)
    return pa.record_batch(
        [
            pa.array([number] * n, pa.int32()),
            pa.array(digests, pa.binary()),
            pa.array(ids, pa.int64()),
            pa.array(copies, pa.int64()),
            pa.array([cells] * n, pa.binary()),
        ],
        names=["shard", "digest", "keep_id", "copies", "filter"],
    )


def _shard(n_shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).cast("int")


def update_index(
    index: DataFrame | None, n_shards: int, inserts: DataFrame | None = None, deletes: DataFrame | None = None
) -> DataFrame:
    """The index after deleting, then inserting digests.

    ``inserts`` has ``doc_id`` and ``digest``, ``deletes`` has ``digest``.
    A deleted digest leaves the index with all its copies; deleting an
    unknown one changes nothing. Pass the ``n_shards`` the index was built
    with. The result holds a row per live digest (``keep_id``: the largest
    doc_id, ``copies``) and a row per shard with its filter; ``live_digests``
    selects the former.
    """
    parts = []
    if index is not None:
        kind = F.when(F.col("filter").isNull(), _ENTRY).otherwise(_FILTER)
        parts.append(index.withColumn("change", kind))
    empty = F.lit(None)
    if deletes is not None:
        parts.append(
            deletes.select(
                _shard(n_shards).alias("shard"),
                "digest",
                empty.cast("long").alias("keep_id"),
                empty.cast("long").alias("copies"),
                empty.cast("binary").alias("filter"),
                F.lit(_DELETE).alias("change"),
            )
        )
    if inserts is not None:
        counted = inserts.select("doc_id", "digest").mapInArrow(
            _count_copies, "digest binary, doc_id long, copies long"
        )
        parts.append(
            counted.select(
                _shard(n_shards).alias("shard"),
                "digest",
                F.col("doc_id").alias("keep_id"),
                "copies",
                empty.cast("binary").alias("filter"),
                F.lit(_INSERT).alias("change"),
            )
        )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    dealt = rows.repartitionById(n_shards, F.col("shard")).sortWithinPartitions("change")
    return dealt.mapInArrow(_apply_changes, INDEX_SCHEMA)


def live_digests(index: DataFrame) -> DataFrame:
    return index.where("filter is null").select("digest", "keep_id", "copies")


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document: which document with an equal text stays.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id with an equal text),
    ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text) and
    ``row_key``. A NULL text counts as empty. A group whose ids are all NULL
    has keep_id NULL and keeps its rows; rows with equal id and text are all
    marked like each other.
    """
    spark = docs.sparkSession
    digests = stored(with_digests(docs), "digests")
    n_shards = max(width(spark), digests.count() // ROWS_PER_SHARD + 1)
    live = live_digests(update_index(None, n_shards, inserts=digests))
    return digests.join(live, "digest").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest doc_id."""
    kept = find_copies(docs).where("kept").groupBy("text_sha256").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("row_key").alias("row_key"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return keep_rows(docs, stored(kept, "kept-texts"))
