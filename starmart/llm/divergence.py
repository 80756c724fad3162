"""How the sources of a language differ in the words they use.

Every source's share of a term is compared with another source's or the whole
language's. Shares are whole numbers, smoothed, and computed exactly.

The terms that a source uses most above its language are ranked without
sorting terms. Terms that are equally frequent in the source and in the
language lie in one cell and have the same value, so values are ranked by
cell, counting the terms in it. Only the cells that reach into the wanted
ranks are expanded to terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.words import LETTERS, parts, split_words

LEAST_DOCS = 30  # documents of a language that a term is in, to be kept
ADDED = 5  # occurrences added to each term's count
WHOLE = 1_000_000_000  # what all shares of a source add up to, about
LAST_RANK = 50  # of the terms listed for a source
HELD_ROWS = 1_000_000  # counts that a task holds before it passes them on

_TERM_COUNTS = "lang string, source string, term string, n long, n_docs long"


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``n_docs`` documents of each ``term`` in each ``lang`` and ``source``.

    Terms are runs of letters and characters outside ASCII; only A to Z are
    lower-cased. ``lang`` and ``source`` must not be NULL; a NULL text has no terms.
    """

    def summed(tables: list[pa.Table]) -> pa.Table:
        keys = ["lang", "source", "term"]
        found = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("n_docs", "sum")])
        return found.select([*keys, "n_sum", "n_docs_sum"]).rename_columns([*keys, "n", "n_docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in parts(batches):
            owner, place, terms = split_words(part["text"], LETTERS)
            groups = pa.table([part["lang"], part["source"]], ["lang", "source"])
            groups = groups.append_column("row", pa.array(np.arange(len(groups))))
            named = groups.group_by(["lang", "source"]).aggregate([("row", "list")])
            members = named["row_list"].combine_chunks()
            group_of = np.empty(len(groups), np.int64)
            group_of[members.flatten().to_numpy()] = np.repeat(np.arange(len(named)), members.value_lengths().to_numpy())
            # Counts by document and term first, then by group and term.
            pairs, n = np.unique(owner * max(1, len(terms)) + place, return_counts=True)
            cells = group_of[pairs // max(1, len(terms))] * max(1, len(terms)) + pairs % max(1, len(terms))
            cells, where, n_docs = np.unique(cells, return_inverse=True, return_counts=True)
            group, term = np.divmod(cells, max(1, len(terms)))
            columns = [named["lang"].take(pa.array(group)), named["source"].take(pa.array(group)), terms.take(pa.array(term))]
            totals = np.bincount(where, n, len(cells)).astype(np.int64)
            held.append(pa.table([*columns, totals, n_docs], ["lang", "source", "term", "n", "n_docs"]))
            if sum(t.num_rows for t in held) > HELD_ROWS:
                yield from summed(held).to_batches()
                held = []
        if held:
            yield from summed(held).to_batches()

    counts = docs.select("text", "lang", "source").mapInArrow(count, _TERM_COUNTS)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share of ``total`` occurrences of ``n_terms`` terms, as a whole number from 1."""
    # Decimals hold the product for any number of occurrences.
    part = F.lit(WHOLE).cast("decimal(10,0)") * (n.cast("decimal(20,0)") + ADDED)
    whole = total.cast("decimal(20,0)") + ADDED * n_terms
    return F.call_function("div", part, F.when(whole > 0, whole)) + 1


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from the others, and the terms that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In the part ``pair`` the items are the other sources of the language and
    the value sums the differences of all terms' shares; in the part ``term``
    they are up to ``LAST_RANK`` terms with a larger share here than in the
    language. Ranks count from 1, the largest value first, equal ones by item.

    A NULL ``lang``, ``source`` or text counts as an empty one; repeated rows
    count each. A language without terms in ``LEAST_DOCS`` documents has
    pairs of value 0 and no terms.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = stored(count_terms(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("in_docs"))
    kept = stored(kept.where(F.col("in_docs") >= LEAST_DOCS).drop("in_docs"), "kept-terms")
    used = stored(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used-terms")

    languages = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("n_terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = stored(groups.fillna(0, ["lang_total", "n_terms", "total"]), "sources")
    result = _far_sources(used, groups).unionByName(_own_terms(used, groups))
    return result.select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank")


def _own_terms(used: DataFrame, groups: DataFrame) -> DataFrame:
    cell = ["lang", "source", "n", "lang_n"]
    here = share(F.col("n"), F.col("total"), F.col("n_terms"))
    everywhere = share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))
    cells = used.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms")).join(groups, ["lang", "source"])
    above = cells.select(*cell, "terms", (here - everywhere).alias("value")).where("value > 0")
    source = Window.partitionBy("lang", "source")
    # The running count takes in all cells of the same value; those before it must leave a rank free.
    upto = F.sum("terms").over(source.orderBy(F.desc("value")))
    alike = F.sum("terms").over(Window.partitionBy("lang", "source", "value"))
    reaching = above.withColumn("before", upto - alike).where(F.col("before") < LAST_RANK).drop("terms", "before")
    rank = F.row_number().over(source.orderBy(F.desc("value"), "term"))
    ranked = used.join(reaching, cell).withColumn("rank", rank).where(F.col("rank") <= LAST_RANK)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _far_sources(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of differences, started as if no term occurred in either source and corrected where one does."""
    none = share(F.lit(0), F.col("total"), F.col("n_terms"))
    sources = groups.select("lang", "source", "n_terms", none.alias("none"))
    others = sources.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))
    pairs = sources.join(others, "lang").where(F.col("source") != F.col("other"))
    apart = lambda a, b: F.abs(F.col(a) - F.col(b))
    neither = pairs.select("lang", "source", "other", F.coalesce(F.col("n_terms") * apart("none", "other_none"), F.lit(0)).alias("value"))

    shares = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", share(F.col("n"), F.col("total"), F.col("n_terms")).alias("share"), none.alias("none")
    )
    # Terms as frequent as each other in a source count together here.
    levels = shares.groupBy("lang", "source", "share", "none").agg(F.count(F.lit(1)).alias("terms"))
    only = levels.join(others, "lang").where(F.col("source") != F.col("other"))
    more = F.col("terms") * (apart("share", "other_none") - apart("none", "other_none"))
    only = only.groupBy("lang", "source", "other").agg(F.sum(more).alias("value"))

    # What sources share: at most one row for each two sources and term.
    second = shares.select("lang", "term", *[F.col(c).alias(f"other_{c}") for c in ("source", "share", "none")])
    both = shares.join(second, ["lang", "term"]).where(F.col("source") < F.col("other_source"))
    more = apart("share", "other_share") - apart("share", "other_none") - apart("none", "other_share") + apart("none", "other_none")
    both = both.groupBy("lang", "source", F.col("other_source").alias("other")).agg(F.sum(more).alias("value"))

    mirrored = only.unionByName(both)
    mirrored = mirrored.unionByName(mirrored.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    summed = neither.unionByName(mirrored).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other"))
    return summed.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", rank.alias("rank"))
