"""A hidden Markov language model, and how likely it finds whole texts.

A text is a walk through hidden states, each of which prefers other words.
States emit classes of words (by hash, so their number is fixed however many
words there are), and a class emits its words as often as training texts have
them. Baum-Welch training counts, in every part of the training texts, how
often each state is expected to be used and left; the counts of all parts are
summed and give the next model. Texts are scored by the forward recursion,
scaled at every word, over their full length.

Words are runs of anything but ASCII white space, with A to Z lower-cased.
Every text ends with an end token, here the empty word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.words import ANY, parts, split_words

STATES = 6
CLASSES = 1 << 14  # of words; the end token has one more of its own
ADDED = 0.1  # occurrences added to each word's count
ROUNDS = 3  # of training on all texts
WINDOW = 512  # tokens of a text that training looks at as one walk
FIRST_WINDOWS, FIRST_ROUNDS = 2_000, 40  # from how many windows the first guess is learned, about, and how long
TRUST = 50.0  # occurrences by which a state's preferences are drawn to the overall ones
COMMON_SHARE, COMMON_BYTES = 1 / 500_000, 64  # every task holds the counts of words that make up so much of all tokens
HELD_WORDS = 2_000_000  # word counts that a task holds before it passes them on
CODES_BYTES = 1_000_000  # of class numbers that are worked on together

_CODE = np.dtype("<u2")


@dataclass(frozen=True)
class Model:
    start: np.ndarray  # chance of each state for the first token
    move: np.ndarray  # of each state (column) after another (row)
    emit: np.ndarray  # of each class (column) in a state (row)


# ------------------------------------------------------------------ recursion


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts ordered from long to short, and how many of them have an n-th token, for n from 0."""
    order = np.argsort(-lengths, kind="stable")
    return order, len(lengths) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), "right")


def log_likelihood(model: Model, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each text's likelihood; ``codes`` holds the texts one after another."""
    order, active = _steps(lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    emit = np.ascontiguousarray(model.emit.T)
    total = np.zeros(len(lengths))
    state = np.broadcast_to(model.start, (len(lengths), len(model.start)))
    for step, n in enumerate(active):
        state = (state[:n] @ model.move if step else state[:n]) * emit[codes[first[:n] + step]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def expected_counts(model: Model, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How often each state is expected to emit each class, to follow each state, and to come first.

    One column for each state; rows are the classes, the states before, and one for first tokens.
    """
    order, active = _steps(lengths)
    first = (np.cumsum(lengths) - lengths)[order]
    emit = np.ascontiguousarray(model.emit.T)
    n_states, n_classes = model.emit.shape
    forward = np.empty((len(codes), n_states))
    scale = np.empty(len(codes))
    state = np.broadcast_to(model.start, (len(lengths), n_states))
    for step, n in enumerate(active):
        at = first[:n] + step
        state = (state[:n] @ model.move if step else state[:n]) * emit[codes[at]]
        scale[at] = total = state.sum(axis=1)
        forward[at] = state = state / total[:, None]
    out = np.zeros((n_classes + n_states + 1, n_states))
    used = forward  # becomes each token's chance of each state
    after = np.ones((len(lengths), n_states))  # the rest of the text, seen from a state
    moves = np.zeros((n_states, n_states))
    for step in range(len(active) - 1, 0, -1):
        n = active[step]
        at = first[:n] + step
        seen = emit[codes[at]] * after[:n] / scale[at][:, None]
        moves += forward[at - 1].T @ seen
        used[at] *= after[:n]
        after[:n] = seen @ model.move.T
    if len(active):
        used[first[: active[0]]] *= after[: active[0]]
        out[-1] = used[first[: active[0]]].sum(axis=0)
    out[n_classes:-1] = moves * model.move
    for k in range(n_states):
        out[:n_classes, k] = np.bincount(codes, used[:, k], n_classes)
    return out


def improved(counts: np.ndarray, overall: np.ndarray) -> Model:
    """The model that expected counts give; states with few occurrences stay near the overall class shares."""
    n_states = counts.shape[1]
    emit = counts[: len(overall)].T + TRUST * overall
    move = counts[len(overall) : -1] + 1.0
    start = counts[-1] + 1.0
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))


def _windows(lengths: np.ndarray) -> np.ndarray:
    """Lengths of the windows that texts are cut into."""
    lengths = lengths[lengths > 0]
    n = -(-lengths // WINDOW)
    cut = np.full(n.sum(), WINDOW)
    cut[np.cumsum(n) - 1] = lengths - (n - 1) * WINDOW
    return cut


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class numbers of some texts, one after another, and how many each has."""
    lengths = pc.binary_length(column).to_numpy() // _CODE.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), _CODE), lengths


# ------------------------------------------------------------------ words


def class_of(word: Column) -> Column:
    """The class of a word; the end token has the last."""
    return F.when(word == "", CLASSES).otherwise(F.pmod(F.crc32(word), F.lit(CLASSES))).cast("int")


def count_words(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``word`` in all texts; the empty word counts their ends."""

    def summed(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("word").aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in parts(batches):
            _, place, words = split_words(part["text"], ANY)
            held.append(pa.table([words, np.bincount(place, minlength=len(words))], ["word", "n"]))
            held.append(pa.table([[""], [part.num_rows]], ["word", "n"]))
            if sum(t.num_rows for t in held) > HELD_WORDS:
                yield from summed(held).to_batches()
                held = []
        if held:
            yield from summed(held).to_batches()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


_ENCODED = (
    "doc_id {id}, row long, training boolean, codes binary, n_tokens long, n_known long, log_counts double, "
    "rare array<struct<word:string,n:long>>"
)


def encode(docs: DataFrame, training: Column, words: DataFrame, n_tokens: int, n_ends: int) -> DataFrame:
    """Every text as class numbers, with the summed logarithms of its words' counts.

    ``words`` counts the ``n_tokens`` tokens of all training texts, ``n_ends``
    of them ends. Words that are not common are listed in ``rare``, for a join
    with all word counts. At most 1 / COMMON_SHARE words can be common.
    """
    often = (F.col("n") >= COMMON_SHARE * n_tokens) & (F.octet_length("word") <= COMMON_BYTES)
    common = words.where(often).toArrow()
    known, log_counts = common["word"].combine_chunks(), np.log10(common["n"].to_numpy() + ADDED)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            n_texts = part.num_rows
            owner, place, found = split_words(part["text"], ANY)
            class_numbers = np.array([zlib.crc32(w) % CLASSES for w in found.cast(pa.binary()).to_pylist()], _CODE)
            lengths = np.bincount(owner, minlength=n_texts)
            codes = np.insert(class_numbers[place], np.cumsum(lengths), CLASSES) if len(place) else np.full(n_texts, CLASSES, _CODE)
            edges = np.r_[0, np.cumsum(lengths + 1)] * _CODE.itemsize
            at = pc.fill_null(pc.index_in(found, value_set=known), -1).to_numpy()
            logs = np.where(at >= 0, log_counts[at], 0.0) if len(known) else np.zeros(len(found))
            # Other words once for each text, with their number.
            other = at[place] < 0
            pairs, n = np.unique(owner[other] * max(1, len(found)) + place[other], return_counts=True)
            of_text, word = np.divmod(pairs, max(1, len(found)))
            starts = np.searchsorted(of_text, np.arange(n_texts + 1))
            rare = pa.StructArray.from_arrays([found.take(pa.array(word)), pa.array(n.astype(np.int64))], ["word", "n"])
            columns = [
                part["doc_id"],
                part["row"],
                part["training"],
                pa.Array.from_buffers(pa.binary(), n_texts, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(codes.astype(_CODE))]),
                pa.array(lengths + 1),
                pa.array(np.bincount(owner[~other], minlength=n_texts) + int(n_ends > 0)),
                pa.array(np.bincount(owner, logs[place], n_texts) + np.log10(n_ends + ADDED)),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), rare),
            ]
            names = ["doc_id", "row", "training", "codes", "n_tokens", "n_known", "log_counts", "rare"]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"), training.alias("training"))
    return rows.mapInArrow(of, _ENCODED.format(id=docs.schema["doc_id"].dataType.simpleString()))


# ------------------------------------------------------------------ training


def train(encoded: DataFrame, n_texts: int, overall: np.ndarray) -> Model:
    """Baum-Welch training on the ``n_texts`` texts marked ``training``.

    A first guess comes from about FIRST_WINDOWS windows, one of a text each;
    after that every round counts all texts. ``overall`` has the share of
    each class in all training texts.
    """
    texts = encoded.where("training").select("row", "codes")
    draw = F.pmod(F.xxhash64("row"), F.lit(1_000_000_000_000))
    drawn = texts.where(draw < FIRST_WINDOWS / max(1, n_texts) * 1_000_000_000_000)
    window = F.substring("codes", 1, WINDOW * _CODE.itemsize).alias("codes")
    codes, lengths = _codes(drawn.select(window).toArrow()["codes"].combine_chunks())
    random = np.random.default_rng(7)
    model = Model(
        np.full(STATES, 1 / STATES),
        np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES),
        (skewed := overall * random.gamma(2.0, size=(STATES, len(overall)))) / skewed.sum(axis=1, keepdims=True),
    )
    if not len(codes):
        return model
    for _ in range(FIRST_ROUNDS):
        model = improved(expected_counts(model, codes, lengths), overall)
    for _ in range(ROUNDS):
        model = improved(_counted(texts, model), overall)
    return model


def _counted(texts: DataFrame, model: Model) -> np.ndarray:
    """``expected_counts`` of all texts. What comes back is as large as the model, however many texts there are."""
    n_states, n_classes = model.emit.shape
    names = [f"state{k}" for k in range(n_states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_classes + n_states + 1, n_states))
        for part in parts(batches, "codes", CODES_BYTES):
            codes, lengths = _codes(part["codes"])
            total += expected_counts(model, codes, _windows(lengths))
        there = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(there), *[pa.array(total[there, k]) for k in range(n_states)]], ["place", *names])

    counts = texts.select("codes").mapInArrow(count, "place long, " + ", ".join(f"{n} double" for n in names))
    summed = counts.groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    out = np.zeros((n_classes + n_states + 1, n_states))
    out[summed["place"].to_numpy()] = np.column_stack([summed[n].to_numpy() for n in names])
    return out


# ------------------------------------------------------------------ scoring


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The likelihood of every text, under the model and under the plain frequencies of its words.

    ``training`` says which rows the model and the frequencies are learned
    from. Returns ``doc_id``, ``training``, ``n_tokens`` (with the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    and ``score``, the latter two as decimal logarithms.

    A NULL text counts as empty, which leaves its end token. Repeated rows
    count each. Without training texts all classes of words are equally
    likely, and a word is certain once its class is known.
    """
    training = F.coalesce(training, F.lit(False))
    words = stored(count_words(docs.where(training)), "word-counts")
    by_class = words.groupBy(class_of(F.col("word")).alias("class")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    class_n, class_words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    class_n[by_class["class"].to_numpy()] = by_class["n"].to_numpy()
    class_words[by_class["class"].to_numpy()] = by_class["words"].to_numpy()
    # A class also has room for one word that training never saw.
    class_total = class_n + ADDED * (class_words + 1)
    n_train, n_words, n_texts = int(class_n.sum()), int(class_words.sum()), int(class_n[CLASSES])
    encoded = stored(encode(docs, training, words, n_train, n_texts), "encoded-texts")
    model = train(encoded, n_texts, class_total / class_total.sum())
    within = Model(model.start, model.move, model.emit / class_total)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "codes", CODES_BYTES):
            logs = log_likelihood(within, *_codes(part["codes"])) / np.log(10)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(logs)], [*part.schema.names[:-1], "walk"])

    columns = ["doc_id", "row", "training", "n_tokens", "n_known", "log_counts"]
    schema = ", ".join(f"{c} {encoded.schema[c].dataType.simpleString()}" for c in columns)
    walked = encoded.select(*columns, "codes").mapInArrow(score, f"{schema}, walk double")
    rare = encoded.select("row", F.inline("rare")).join(words.withColumnRenamed("n", "seen"), "word", "left")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("n") * F.log10(F.coalesce("seen", F.lit(0)) + ADDED)).alias("rare_logs"),
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    return walked.join(rare, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(n_train + ADDED * (n_words + 1)))).alias("base_score"),
        (log_counts + F.col("walk")).alias("score"),
    )
