"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks give the base spans. Beside them, generous
patterns propose candidates, which may overlap, and boosted trees score each
candidate by its format and its surroundings. The trees learn from all
candidates, where one counts as personal data if it is a base span of its
kind. They see neither the check digit nor the ranges that the strict checks
test, and other spellings (a phone number without its plus, an address with
its signs spelled out) only as the strict one, so whatever looks and stands
like verified data scores alike. The
threshold of each kind is set where most verified candidates that were kept
out of the training pass. Candidates that look alike are learned from as one
row with a weight. The verified and the other candidates of each kind have a
highest weight in all, so that a rare kind counts beside a frequent one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import pyarrow as pa

from starmart.llm.spans import SPANS, Span, count_kind, kind_number, overlaps, spans_text
from starmart.llm.tables import stored

KINDS = ["email", "ip", "card", "phone"]
MOST_WEIGHT = 5_000  # of each kind, verified and others each; a candidate weighs 1 until they are more
ENOUGH_VERIFIED = 100  # with fewer of a kind, the trees are fitted and the threshold is set on all of them
KEPT_RECALL = 0.95  # of the verified candidates, how many the threshold of their kind lets through
LEAST_SCORE = 0.5  # the threshold of a kind without verified candidates
TREES, DEPTH, LEAST_BINS = 10, 3, 32
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Candidates: an address may be spelled out, numbers may lack their plus or use other separators.
_LOOSE = {
    "email": re.compile(
        r"[\w.%+-]{1,64} ?(?:@|[(\[]at[)\]]) ?[\w-]{1,63}(?:(?:\.| \. ?| ?[(\[]dot[)\]] ?)[\w-]{1,63})+"
    ),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\.|\[\.\]|,)[0-9]{1,3}){3}(?![\w.]*[0-9])"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ ./-]?[0-9]){12,18}(?!\w)"),
    "phone": re.compile(r"(?<!\w)(?:\+|00|\()?[0-9][0-9 ()./-]{6,20}[0-9](?!\w)"),
}
# What tells these spellings from the strict ones, and what the strict ones have there.
_SPELLINGS = {
    "email": [(re.compile(r" ?(?:@|[(\[]at[)\]]) ?"), "@"), (re.compile(r" ?(?:\.|[(\[]dot[)\]]) ?"), ".")],
    "ip": [(re.compile(r"\[\.\]"), ".")],
    "card": [(re.compile(r"[./]"), "-")],
    "phone": [(re.compile(r"^(?:\+|00)"), ""), (re.compile("/"), "-")],
}
_HINTS = {
    "email": re.compile(r"mail|contact|write", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|host|server|address", re.IGNORECASE),
    "card": re.compile(r"card|visa|account|iban", re.IGNORECASE),
    "phone": re.compile(r"phone|tel|call|fax|mobil", re.IGNORECASE),
}
NEAR = 30  # characters on each side that count as surroundings


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of the strict patterns that pass their checks, by kind and start."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        # The local part is the longest run before the @ that no earlier match has used.
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        if local := len(before) - len(before.rstrip(LOCAL_PART)):
            free = m.end()
            found.append(("email", m.start() - local, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def strict_spelling(kind: str, found: str) -> str:
    """A candidate as the strict pattern of its kind would have it; phone numbers lose their plus."""
    for pattern, plain in _SPELLINGS[kind]:
        found = pattern.sub(plain, found)
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int, list[float]]]:
    """Everything that might be personal data, with the features it is judged by."""
    for kind, pattern in _LOOSE.items():
        if kind == "email" and "@" not in text and "at)" not in text and "at]" not in text:
            continue
        for m in pattern.finditer(text):
            start, end = m.span()
            before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
            plain = strict_spelling(kind, m[0])
            features = [
                KINDS.index(kind),
                len(plain),
                sum(c.isdigit() for c in plain),
                sum(not c.isalnum() for c in plain),
                len(re.findall(r"[0-9]+", plain)),
                plain.count("."),
                plain.count(" "),
                sum(c.isdigit() for c in before + after),
                before[-1:].isspace() or not before,
                after[:1].isspace() or not after,
                bool(_HINTS[kind].search(before)),
            ]
            yield kind, start, end, [float(x) for x in features]


def _examine(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        base = base_spans(text or "")
        verified, taken = set(base), overlaps(base)
        rows.append(
            {
                "base": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in base],
                "candidates": [
                    {"kind": k, "start": a, "end": b, "features": f, "verified": (k, a, b) in verified, "free": not taken(a, b)}
                    for k, a, b, f in candidates(text or "")
                ],
            }
        )
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    more = [("features", pa.list_(pa.float64())), ("verified", pa.bool_()), ("free", pa.bool_())]
    shape = [("base", pa.list_(pa.struct(span))), ("candidates", pa.list_(pa.struct(span + more)))]
    return pa.array(rows, pa.struct(shape))


_EXAMINED = (
    f"struct<base:{SPANS},"
    "candidates:array<struct<kind:string,start:int,end:int,features:array<double>,verified:boolean,free:boolean>>>"
)


def learn_looks(found: DataFrame) -> tuple[DataFrame, GBTClassificationModel | None]:
    """All candidates, counted (``times``) by kind and features, and the trees fitted on them.

    Those ``for_threshold`` are verified and, if there are enough of their
    kind, kept out of the training. No trees if there is nothing to tell apart.
    """
    enough = F.count(F.lit(1)) >= ENOUGH_VERIFIED
    sizes = found.groupBy("kind", "verified").agg(F.count(F.lit(1)).alias("n"), enough.alias("many"))
    kept_out = F.col("verified") & (F.pmod(F.xxhash64("start", "row"), F.lit(4)) == 0)
    counted = found.groupBy("kind", "features", "verified", kept_out.alias("drawn")).agg(F.count(F.lit(1)).alias("times"))
    alike = counted.join(F.broadcast(sizes), ["kind", "verified"]).select(  # two rows per kind
        "kind",
        "times",
        array_to_vector("features").alias("input"),
        F.col("verified").cast("double").alias("label"),
        (F.col("times") * F.least(F.lit(1.0), MOST_WEIGHT / F.col("n"))).alias("weight"),
        (F.col("drawn") & F.col("many")).alias("kept_out"),
        (F.col("verified") & (F.col("drawn") | ~F.col("many"))).alias("for_threshold"),
    )
    alike = stored(alike, "candidates-alike")
    if alike.select("label").distinct().count() < 2:
        return alike, None
    # The trees take their splits from as many rows as the square of the bins: from all of them.
    bins = max(LEAST_BINS, math.ceil(math.sqrt(alike.count())))
    trees = GBTClassifier(
        featuresCol="input", labelCol="label", weightCol="weight", maxBins=bins, maxIter=TREES, maxDepth=DEPTH, seed=7
    )
    return alike, trees.fit(alike.where("not kept_out"))


def score_candidates(found: DataFrame) -> DataFrame | None:
    """Candidates (``kind``, ``features``, ``verified``, ...) that the trees take for personal data.

    None if the candidates are all verified or all not, as there is nothing
    to learn then.
    """
    alike, trees = learn_looks(found)
    if trees is None:
        return None
    score = vector_to_array("probability")[1].alias("score")
    passing = trees.transform(alike.where("for_threshold")).select("kind", "times", score)
    passing = passing.groupBy("kind").agg(F.percentile("score", F.lit(1 - KEPT_RECALL), F.col("times")).alias("least"))
    rows = found.withColumn("input", array_to_vector("features"))
    scored = trees.transform(rows).select("row", "kind", "start", "end", "free", score)
    least = F.coalesce("least", F.lit(LEAST_SCORE))
    return scored.join(F.broadcast(passing), "kind", "left").where(F.col("score") >= least)  # a row per kind


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (arrays of spans) of every document.

    ``spans`` has all of ``base`` and the candidates chosen beside them that
    overlap no base span. A NULL text counts as empty and has none.
    """
    examined = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.arrow_udf(_examine, _EXAMINED)("text").alias("found")
    )
    examined = stored(examined.select("doc_id", "row", "found.*"), "examined-texts")
    found = examined.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    chosen = score_candidates(found)
    if chosen is None:
        return examined.select("doc_id", "base", F.col("base").alias("spans"))
    more = chosen.where("free").groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    added = F.coalesce("more", F.array().cast(SPANS))
    return examined.join(more, "row", "left").select("doc_id", "base", F.concat("base", added).alias("spans"))


def by_kind(span):
    return F.struct(kind_number(span, KINDS), span["start"], span["end"])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts of base spans per kind, their digest, and all spans as text."""
    return find_personal_data(docs).select(
        "doc_id",
        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("base"), by_kind), 256).alias("base_sha256"),
        spans_text(F.col("spans"), by_kind).alias("spans"),
    )
