"""Ranking all documents for given texts by the words they share.

First, documents are put into an index in blocks of some thousand: each block
lists, for every term that a query has, the documents with it. Then every
block is searched for every query without looking up any document: the lists
of the query's terms are read from the highest impact down, a stretch at a
time. What a document has shown so far is the least it can score; the next
unread impact of each list it has not appeared in is the most it can add.
Reading goes on until every document that could still be among the best has
its final score, so that members, ties and scores are all exact. The best of
earlier blocks in the same task end the reading of later ones sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.words import LETTERS_AND_DIGITS, parts, split_words

BLOCK_BYTES = 32_000_000  # of text that is indexed as one block, about
TERMS_AT_ONCE = 200_000  # of queries that are answered together; a longer query is alone
FIRST_STRETCH = 32  # postings read from each list at first; each next stretch is twice as long

_INDEX = (
    "doc_ids array<{id}>, lengths array<long>, terms array<int>, ends array<int>, docs array<int>, times array<int>"
)


@dataclass
class Best:
    """The highest-scoring documents of one query so far, best first."""

    scores: np.ndarray
    no_id: np.ndarray
    ids: np.ndarray

    def with_more(self, scores: np.ndarray, no_id: np.ndarray, ids: np.ndarray, k: int) -> Best:
        scores, no_id, ids = np.r_[self.scores, scores], np.r_[self.no_id, no_id], np.r_[self.ids, ids]
        first = np.lexsort((ids, no_id, -scores))[:k]
        return Best(scores[first], no_id[first], ids[first])


def query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each ``item_id``, and the ``batch`` in which the item is answered.

    Rows of the same item count as one text. Items without terms are left out.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            owner, place, terms = split_words(part["text"], LETTERS_AND_DIGITS)
            yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(owner)), terms.take(pa.array(place))], ["item_id", "term"])

    item_type = queries.schema["item_id"].dataType.simpleString()
    terms = queries.select("item_id", "text").mapInArrow(split, f"item_id {item_type}, term string").distinct()
    sizes = terms.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("item_id")) - F.col("n")
    batches = sizes.select(F.col("item_id").alias("of"), F.floor(before / TERMS_AT_ONCE).alias("batch"))
    return terms.join(batches, terms["item_id"].eqNullSafe(batches["of"])).select("item_id", "term", "batch")


def index_documents(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """Blocks of documents: ids and lengths in terms, and for each of ``terms`` in the block the documents with it.

    ``terms`` are named by their place. The postings of a term end at its
    entry in ``ends``; ``docs`` are places in the block and ``times`` says how
    often the term occurs there. Documents without any term are left out.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        n_docs, n_bytes = 0, 0

        def block() -> pa.RecordBatch:
            ids = pa.concat_arrays([h[0] for h in held])
            lengths, term, doc, times = (np.concatenate([h[k] for h in held]) for k in (1, 2, 3, 4))
            order = np.lexsort((doc, term))
            term, doc, times = term[order], doc[order], times[order]
            there, counts = np.unique(term, return_counts=True)
            columns = [ids, lengths, there.astype(np.int32), np.cumsum(counts).astype(np.int32), doc.astype(np.int32), times.astype(np.int32)]
            rows = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c)) for c in columns]
            return pa.RecordBatch.from_arrays(rows, ["doc_ids", "lengths", "terms", "ends", "docs", "times"])

        for part in parts(batches):
            owner, place, words = split_words(part["text"], LETTERS_AND_DIGITS)
            lengths = np.bincount(owner, minlength=part.num_rows)
            number = np.cumsum(lengths > 0) - 1 + n_docs
            asked = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy()
            wanted = asked[place] >= 0
            pairs, times = np.unique(owner[wanted] * max(1, len(words)) + place[wanted], return_counts=True)
            doc, word = np.divmod(pairs, max(1, len(words)))
            held.append((part["doc_id"].filter(pa.array(lengths > 0)), lengths[lengths > 0], asked[word], number[doc], times))
            n_docs, n_bytes = int((lengths > 0).sum()) + n_docs, n_bytes + part["text"].nbytes
            if n_bytes >= BLOCK_BYTES:
                yield block()
                held, n_docs, n_bytes = [], 0, 0
        if held:
            yield block()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(index, _INDEX.format(id=id_type))


def read_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``k`` best, and their final scores.

    Each list has documents and their impacts, highest first. Documents below
    ``least`` are of no interest; of those returned, all that score more than
    0 and belong to the ``k`` best are there, with all that tie with the last.
    """
    score = np.zeros(n_docs, np.int64)
    seen = np.zeros((n_docs, len(lists)), bool)
    following = np.array([impacts[0] if len(impacts) else 0 for _, impacts in lists], np.int64)
    start, stretch = 0, FIRST_STRETCH
    while True:
        for t, (docs, impacts) in enumerate(lists):
            if following[t]:
                read = docs[start : start + stretch]
                score[read] += impacts[start : start + stretch]
                seen[read, t] = True
                following[t] = impacts[start + stretch] if start + stretch < len(impacts) else 0
        start, stretch = start + stretch, 2 * stretch
        floor = max(1, least, int(np.partition(score, -k)[-k]) if n_docs >= k else 0)
        open_docs = np.flatnonzero(score + following.sum() >= floor)
        most = score[open_docs] + (~seen[open_docs] @ following)
        open_docs, most = open_docs[most >= floor], most[most >= floor]
        if (most == score[open_docs]).all():
            return open_docs, score[open_docs]


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII, with A to
    Z lower-cased. Rare terms weigh more, and a term's occurrences count less
    the more there are and the longer the document is. Only scores above 0
    are listed, equal ones by ascending ``doc_id``, a NULL id last.

    NULL texts have no terms; rows of ``docs`` with equal ids are ranked each,
    and rows of ``queries`` with equal ``item_id`` are one query.
    """
    asked = stored(query_terms(queries), "query-terms")
    n_batches = asked.agg(F.coalesce(F.max("batch") + 1, F.lit(0)).alias("n")).first().n
    found = [_search(docs, asked.where(F.col("batch") == b).drop("batch"), k) for b in range(n_batches)]
    item, doc = queries.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    best = docs.sparkSession.createDataFrame([], f"item_id {item}, doc_id {doc}, score long")
    for part in found:
        best = best.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item; ``asked`` has a bounded number of terms."""
    pairs = asked.toArrow().combine_chunks()
    coded = pairs["term"].combine_chunks().dictionary_encode()
    by_item = pa.table([pairs["item_id"], coded.indices], ["item_id", "term"]).group_by("item_id").aggregate([("term", "list")])
    items, terms_of = by_item["item_id"].combine_chunks(), [np.array(x) for x in by_item["term_list"].to_pylist()]
    index = stored(index_documents(docs, coded.dictionary), "word-index")

    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    whole = index.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0)).alias("docs"), F.coalesce(F.sum(size), F.lit(0)).alias("terms")).first()
    counts = index.select(F.posexplode("terms").alias("at", "term"), "ends").select(
        "term", (F.get("ends", "at") - F.coalesce(F.get("ends", F.col("at") - 1), F.lit(0))).alias("docs")
    )
    weights = np.zeros(len(coded.dictionary), np.int64)
    for row in counts.groupBy("term").agg(F.sum("docs").alias("docs")).collect():  # one row for each term asked
        weights[row.term] = math.floor(1000 * math.log((2 * whole.docs + 2) / (2 * row.docs + 1)))
    n_all, n_terms = whole.docs, whole.terms

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.array([], np.int64)
        best = [Best(none, none.astype(bool), none) for _ in terms_of]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, ends, docs, times = (c[row].values for c in batch.columns)
                if not len(terms):
                    continue
                no_id = ids.is_null().to_numpy(zero_copy_only=False)
                ids = pc.fill_null(ids, 0).to_numpy()
                terms, ends, docs, times = terms.to_numpy(), ends.to_numpy(), docs.to_numpy(), times.to_numpy().astype(np.int64)
                # Whole numbers of any size, once for each length.
                different, which = np.unique(lengths.to_numpy(), return_inverse=True)
                damping = np.array([10 + 90 * n * n_all // n_terms for n in different.tolist()], np.int64)[which]
                term = np.repeat(np.arange(len(terms)), np.diff(ends, prepend=0))
                impacts = weights[terms[term]] * (1_000_000_000 * times // (1000 * times + 8 * damping[docs]))
                order = np.lexsort((-impacts, term))
                docs, impacts = docs[order], impacts[order]
                place = np.full(len(weights), -1)
                place[terms] = np.arange(len(terms))
                starts = np.r_[0, ends]
                for item, own in enumerate(terms_of):
                    here = place[own[place[own] >= 0]]
                    lists = [(docs[starts[t] : starts[t + 1]], impacts[starts[t] : starts[t + 1]]) for t in here]
                    if lists:
                        least = best[item].scores[-1] if len(best[item].scores) == k else 1
                        chosen, scores = read_lists(lists, len(ids), k, least)
                        best[item] = best[item].with_more(scores, no_id[chosen], ids[chosen], k)
        item = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        if len(item):
            doc_ids = pa.array(np.concatenate([b.ids for b in best]), mask=np.concatenate([b.no_id for b in best]))
            yield pa.RecordBatch.from_arrays(
                [items.take(pa.array(item)), doc_ids, pa.array(np.concatenate([b.scores for b in best]))], ["item_id", "doc_id", "score"]
            )

    item_type, id_type = asked.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString()
    return index.mapInArrow(search, f"item_id {item_type}, doc_id {id_type}, score long")
