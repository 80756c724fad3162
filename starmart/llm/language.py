"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent n-grams of a language, most frequent first.
A document's own list is compared with every profile: each of its n-grams
counts by how many places it stands from its place in the profile, or by the
length of the profile when it is not there. The nearest profile wins.

N-grams are one to three bytes of the lower-cased text in UTF-8, taken within
words; a word's edges count as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400  # n-grams in a profile and in a document's list
TRAINING_TEXTS = 10_000  # distinct texts that a language's profile is learned from, about
PIECE_CHARS = 1_000_000  # longer texts are counted in pieces, cut at blanks
BLOCK_TEXTS, BLOCK_CHARS = 500, 500_000  # texts counted together
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_GRAM_BITS = 26  # two bits for the length, 24 for the bytes
_KEEP = np.full(256, 32, np.uint8)  # bytes of words stay, all others become blanks
_KEEP[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_KEEP[128:] = np.arange(128, 256)


@dataclass
class Profiles:
    """Languages, and for each n-gram that any profile has its place in all of them."""

    languages: list[str]
    grams: np.ndarray  # sorted
    places: np.ndarray  # one row per n-gram, one column per language


def _pieces(text: str) -> Iterator[str]:
    while len(text) > PIECE_CHARS and (cut := text.find(" ", PIECE_CHARS)) > 0:
        yield text[:cut]
        text = text[cut:]
    yield text


def _count_block(pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted document-and-n-gram keys of some texts, and how often each occurs."""
    parts = [b" %b " % t.lower().encode("utf-8", "replace") for _, t in pieces]
    docs = np.repeat(np.array([d for d, _ in pieces], np.int64), [len(p) for p in parts])
    data = _KEEP[np.frombuffer(b"".join(parts), np.uint8)]
    blank = data == 32
    once = ~(blank & np.r_[False, blank[:-1]] & np.r_[False, docs[1:] == docs[:-1]])
    data, docs, blank = data[once].astype(np.int64), docs[once] << _GRAM_BITS, blank[once]
    two = data[:-1] << 8 | data[1:]
    keys = [
        (docs | 1 << 24 | data)[~blank],
        (docs[1:] | 2 << 24 | two)[docs[1:] == docs[:-1]],
        (docs[2:] | 3 << 24 | two[:-1] << 8 | data[2:])[(docs[2:] == docs[:-2]) & ~blank[1:-1]],
    ]
    return np.unique(np.concatenate(keys), return_counts=True)


def count_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some texts: text number, n-gram and count, sorted by the first two."""
    found, block, chars = [], [], 0
    for number, text in enumerate(texts):
        for piece in _pieces(text or ""):
            block.append((number, piece))
            chars += len(piece)
            if chars > BLOCK_CHARS or len(block) >= BLOCK_TEXTS:
                found.append(_count_block(block))
                block, chars = [], 0
    if block:
        found.append(_count_block(block))
    keys, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])  # a text may span blocks
    if len(starts) < len(keys):
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        keys, counts = keys[starts], np.add.reduceat(counts, starts)
    return keys >> _GRAM_BITS, keys & ((1 << _GRAM_BITS) - 1), counts


def distances(texts: list[str | None], profiles: Profiles) -> np.ndarray:
    """Mean places out of place, as a share of the profile length, per text and language."""
    docs, grams, counts = count_grams(texts)
    order = np.lexsort((grams, -counts, docs))
    docs, grams = docs[order], grams[order]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
    place = np.arange(len(docs)) - np.repeat(starts, np.diff(np.r_[starts, len(docs)]))
    listed = place < PROFILE_LENGTH
    docs, grams, place = docs[listed], grams[listed], place[listed]
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    there = profiles.places[at]
    missing = (there < 0) | (profiles.grams[at] != grams)[:, None]
    apart = np.where(missing, PROFILE_LENGTH, np.abs(there - place[:, None]))
    out = np.ones((len(texts), len(profiles.languages)))
    if len(docs):
        starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        sizes = np.diff(np.r_[starts, len(docs)])
        out[docs[starts]] = np.add.reduceat(apart, starts, axis=0) / (sizes * PROFILE_LENGTH)[:, None]
    return out


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Profiles of all values of ``lang`` from the ``text`` of labelled documents.

    Rows without a language or text are passed over. About ``TRAINING_TEXTS``
    distinct texts of each language are used, chosen by hash; copies count once.
    There is one row of shares, and one profile, for each value of ``lang``;
    these are taken to be languages and therefore few.
    """
    usable = labelled.where("lang is not null and text is not null").select("lang", "text")
    texts = F.approx_count_distinct("text")
    shares = usable.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(TRAINING_TEXTS) / texts).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK_TEXTS) for at in range(0, batch.num_rows, BLOCK_TEXTS)):
                docs, grams, counts = count_grams(part["text"].to_pylist())
                table = pa.table({"lang": part["lang"].take(pa.array(docs)), "gram": grams, "n": counts})
                summed = table.group_by(["lang", "gram"]).aggregate([("n", "sum")])
                yield from summed.select(["lang", "gram", "n_sum"]).rename_columns(["lang", "gram", "n"]).to_batches()

    counts = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = counts.withColumn("place", F.row_number().over(by_count) - 1).where(F.col("place") < PROFILE_LENGTH)
    rows = ranked.select("lang", "gram", "place").collect()  # PROFILE_LENGTH rows per language
    languages = sorted({r.lang for r in rows})
    grams = np.unique(np.array([r.gram for r in rows], np.int64))
    places = np.full((len(grams), len(languages)), -1)
    for r in rows:
        places[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.place
    return Profiles(languages, grams, places)


def predict(texts: list[str | None], profiles: Profiles) -> tuple[list[str], list[float]]:
    """The nearest language of each text and how near it is (0 to 1).

    Texts that are NULL or have no letters are ``und`` with score 0, and so is
    every text when there are no profiles. Of equally near languages the
    first in alphabetical order wins.
    """
    if not profiles.languages or not texts:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    parts = [texts[at : at + BLOCK_TEXTS] for at in range(0, len(texts), BLOCK_TEXTS)]
    far = np.concatenate([distances(part, profiles) for part in parts])
    best = far.argmin(axis=1)
    has_letters = [bool(t and _LETTER.search(t)) for t in texts]
    names = [profiles.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letters, strict=True)]
    scores = np.where(has_letters, 1 - far.min(axis=1), 0.0)
    return names, scores.tolist()


def language_of(profiles: Profiles):
    """A column function: text to a struct of ``lang`` and ``score``."""

    def of(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), BLOCK_TEXTS):  # so that few texts are copied at a time
            some_names, some_scores = predict(texts.slice(at, BLOCK_TEXTS).to_pylist(), profiles)
            names += some_names
            scores += some_scores
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(of, "lang string, score double")
