"""Judging urls by written rules, and by rules mined from what these decide.

A written rule names a host and the start of a path. Its verdicts serve as
labels: frequent-pattern mining finds combinations of url tokens that nearly
always go with a block. Urls without a verdict count as not blocked there, so
that a mined rule cannot block a kind of url that is mostly undecided. Mined
rules are kept if they decide at least one more url and no part of them is as
sure. All tokens of a url may be combined, however many it has. Combinations
grow token by token, and only while they can still lead to a rule: one that
has the same urls as a part of it, or no undecided url, is not extended. To
match, each rule is listed under its rarest token, and a url looks up its
tokens in that index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
LEAST_CONFIDENCE = 0.9  # share of the urls covered by a mined rule that are blocked
LEAST_BLOCKED = 9  # blocked urls that it covers: with fewer, a single undecided one makes it unsure
LEAST_PART = 1 / 100_000  # of all blocked urls that it covers, which bounds the number of frequent tokens


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str  # from its first slash

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def written_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, else NULL."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """What a url is made of: labels of the host, folders of the path, and the ending of the host."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    tokens = F.array_distinct(F.concat(labels, folders))
    return F.filter(tokens, lambda x: ~x.isin("host:", "path:"))


def telling_tokens(labelled: DataFrame) -> tuple[DataFrame, int]:
    """The tokens of urls that may be in a rule (``items``), and how many blocked urls a rule needs.

    A token needs as many itself, and an undecided url. Urls with the same
    ``items`` are one row: ``n`` urls, of them ``n_blocked`` and ``n_open``
    (undecided). Urls without any are left out.
    """
    blocked = F.coalesce(F.col("verdict") == BLOCK, F.lit(False))
    least = max(LEAST_BLOCKED, int(labelled.where(blocked).count() * LEAST_PART))
    tokens = labelled.select("row", blocked.alias("blocked"), F.isnull("verdict").alias("open"), F.explode("tokens").alias("token"))
    known = tokens.groupBy("token").agg(F.count_if("blocked").alias("n_blocked"), F.count_if("open").alias("n_open"))
    known = known.where((F.col("n_blocked") >= least) & (F.col("n_open") > 0)).select("token")
    urls = tokens.join(known, "token").groupBy("row", "blocked", "open").agg(F.array_sort(F.collect_list("token")).alias("items"))
    counts = [F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("n_blocked"), F.count_if("open").alias("n_open")]
    return urls.groupBy("items").agg(*counts), least


def _parts(combined: DataFrame) -> DataFrame:
    """Each combination once for every part of it that has one item less (``part``)."""
    each = combined.withColumn("left_out", F.explode("items"))
    return each.withColumn("part", F.array_remove("items", F.col("left_out"))).drop("left_out")


def frequent_combinations(told: DataFrame, least: int) -> DataFrame:
    """Combinations (``items``, in order) with ``n`` and ``n_blocked`` urls, from the rows of ``telling_tokens``.

    All that have ``least`` blocked urls, an undecided one, and fewer urls
    than any part of them.
    """
    told = stored(told.withColumn("basket", F.monotonically_increasing_id()), "url-tokens")
    counts = [F.sum(c).alias(c) for c in ("n", "n_blocked", "n_open")]
    held = told.select("basket", "n", "n_blocked", "n_open", F.explode("items").alias("last"))
    held = held.select("basket", "n", "n_blocked", "n_open", F.array().cast("array<string>").alias("start"), "last")
    items = F.concat("start", F.array("last")).alias("items")
    found = None
    while True:
        level = held.groupBy(items).agg(*counts).where((F.col("n_blocked") >= least) & (F.col("n_open") > 0))
        if found is not None:
            parts = _parts(level).join(before.select(F.col("items").alias("part"), F.col("n").alias("n_part")), "part")
            whole = (F.count(F.lit(1)) == F.size("items")) & (F.min("n_part") > F.col("n"))
            level = parts.groupBy("items", "n", "n_blocked", "n_open").agg(whole.alias("whole")).where("whole").drop("whole")
        before = stored(level, "url-combinations")
        found = before if found is None else found.unionByName(before)
        if before.isEmpty():
            return found.select("items", "n", "n_blocked")
        # Two combinations of a url that differ in their last item make the next longer one.
        kept = before.select(F.slice("items", 1, F.size("items") - 1).alias("start"), F.element_at("items", -1).alias("last"))
        held = stored(held.join(kept, ["start", "last"]), "held-combinations")
        other = held.select("basket", "start", F.col("last").alias("next"))
        longer = held.join(other, ["basket", "start"]).where("last < next")
        held = longer.select("basket", "n", "n_blocked", "n_open", items.alias("start"), F.col("next").alias("last"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Token combinations that go with a block, from ``row``, ``tokens`` and ``verdict`` (or NULL) of urls.

    Returns ``items``, ``confidence`` and ``rarest`` (the item that fewest
    urls have).
    """
    found = frequent_combinations(*telling_tokens(labelled))
    sure = found.select("items", (F.col("n_blocked") / F.col("n")).alias("confidence")).where(F.col("confidence") >= LEAST_CONFIDENCE)
    # A rule says nothing new if a part of it is as sure: look up all parts with one item less.
    known = sure.select(F.col("items").alias("part"), F.col("confidence").alias("part_confidence"))
    implied = _parts(sure).join(known, "part").where("part_confidence >= confidence").select("items")
    new = sure.join(implied, "items", "left_anti")
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("item"), "n")
    listed = new.withColumn("item", F.explode("items")).join(single, "item")
    return listed.groupBy("items", "confidence").agg(F.min_by("item", F.struct("n", "item")).alias("rarest"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` of every page.

    The longest written rule that fits decides; without one, a url with all
    tokens of a mined rule is blocked and any other allowed. A url that is
    NULL or has no ``://`` has an empty host and path and is allowed.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", F.monotonically_increasing_id().alias("row"), host.alias("host"), path.alias("path"))
    ruled = written_rule(F.col("host"), F.col("path"), rules)
    urls = stored(split.withColumn("written", ruled).withColumn("tokens", url_tokens(F.col("host"), F.col("path"))), "urls")
    index = stored(mine_rules(urls.select("row", "tokens", "written.verdict")), "mined-rules")
    looked_up = urls.where("written is null").select("row", "tokens", F.explode("tokens").alias("rarest"))
    hits = (
        looked_up.join(index, "rarest")
        .where(F.size(F.array_except("items", "tokens")) == 0)
        .groupBy("row")
        .agg(F.max_by("items", F.struct("confidence", "items")).alias("mined"))
    )
    by_method = F.when(F.col("mined").isNotNull(), BLOCK).otherwise(ALLOW)
    return urls.join(hits, "row", "left").select(
        "page_id",
        "host",
        "path",
        F.col("written.name").alias("rule"),
        F.coalesce("written.verdict", by_method).alias("verdict"),
        F.array_join("mined", " ").alias("mined_rule"),
    )
