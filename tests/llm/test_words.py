"""Operators that split texts into words: source divergence, language model, search.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import divergence, hidden_markov, lexical_search
from starmart.llm.hidden_markov import Model

LETTER_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
ODD_TEXTS = [None, "", "   ", " \t\n", "42 !?", "ÄRGER ärger Été été", "a" * 70_000, "x1 X1 x-1\x1cx1"]


def made_up(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    words = ["the", "The", "of", "maß", "été", "data", "λόγος", "x1", "7", "row-major", "end."]
    return [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40))) for _ in range(n)]


# ---------------------------------------------------------------- source divergence


def expected_divergence(rows):
    groups, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        terms = LETTER_TERM.findall((text or "").translate(SMALL))
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in in_docs[lang].items() if n >= 30]
        overall = Counter({t: sum(groups[lang, s][t] for s in names) for t in kept})

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, of_lang = {s: shares(groups[lang, s]) for s in names}, shares(overall)
        for s in names:
            far = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o) for o in names if o != s]
            own = [(of_lang[t] - share[s][t], t) for t in kept if groups[lang, s][t] and share[s][t] > of_lang[t]]
            for part, items in (("pair", far), ("term", own)):
                ranked = sorted(items, key=lambda x: (x[0], x[1].encode()))[: 50 if part == "term" else None]
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_divergence_equals_a_plain_count(documents):
    draw = random.Random(3)
    texts = made_up(260, 1) + ODD_TEXTS
    rows = [(i, t, draw.choice(["en", "el", None]), draw.choice(["a", "b", "é", "c", None])) for i, t in enumerate(texts)]
    rows += [rows[5]] * 3 + [(900, "rare words only", "xx", "a"), (901, None, "xx", "b")]
    # A hundred terms that are equally frequent in one source: fifty fit, in the order of their bytes.
    rows += [(1000 + i, " ".join(f"tie{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(100)), "tt", "p") for i in range(30)]
    rows += [(2000 + i, "other", "tt", "q") for i in range(30)]
    found = divergence.source_divergence(documents(rows))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == expected_divergence(rows)


def test_divergence_of_no_documents(documents):
    assert divergence.source_divergence(documents([])).count() == 0


# ---------------------------------------------------------------- language model


def tiny_model(seed: int = 5) -> Model:
    draw = np.random.default_rng(seed)
    return Model(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2), draw.dirichlet([1, 1, 1], 2))


def test_recursions_equal_a_sum_over_all_walks():
    model, texts = tiny_model(), [[0, 2, 1, 1], [2], [1, 0]]
    codes, lengths = np.concatenate(texts).astype("<u2"), np.array([len(t) for t in texts])
    want_logs, want = [], np.zeros((3 + 2 + 1, 2))
    for text in texts:
        walks = {}
        for walk in itertools.product(range(2), repeat=len(text)):
            p = model.start[walk[0]] * math.prod(model.emit[s, c] for s, c in zip(walk, text, strict=True))
            walks[walk] = p * math.prod(model.move[a, b] for a, b in itertools.pairwise(walk))
        total = sum(walks.values())
        want_logs.append(math.log(total))
        for walk, p in walks.items():
            want[-1, walk[0]] += p / total
            for s, c in zip(walk, text, strict=True):
                want[c, s] += p / total
            for a, b in itertools.pairwise(walk):
                want[3 + a, b] += p / total
    assert hidden_markov.log_likelihood(model, codes, lengths) == pytest.approx(want_logs)
    assert hidden_markov.expected_counts(model, codes, lengths) == pytest.approx(want)


def test_plain_frequencies_and_counts(documents, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COMMON_SHARE", 0.1)  # all others are joined
    rows = [(i, t) for i, t in enumerate(made_up(60, 2) + ODD_TEXTS)] + [(3, "again"), (3, "again")]
    learned = F.col("doc_id") % 4 != 0
    found = hidden_markov.score_texts(documents(rows), learned).collect()
    tokens = [(i, [*WORD.findall((t or "").translate(SMALL)), None]) for i, t in rows]
    counts = Counter(w for i, words in tokens if i % 4 for w in words)
    total = sum(counts.values())
    level = math.log10(total + 0.1 * (len(counts) + 1))
    want = [
        (i, bool(i % 4), len(words), sum(w in counts for w in words), total, round(sum(math.log10(counts[w] + 0.1) - level for w in words), 6))
        for i, words in tokens
    ]
    got = [(r.doc_id, r.training, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found]
    assert sorted(got) == sorted(want)
    assert all(math.isfinite(r.score) and r.score <= 0 for r in found)


def test_hidden_states_help_on_unseen_texts(documents):
    draw = random.Random(8)
    # Two invented languages without common words; each text keeps to one.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{draw.randint(1, 40)}" for _ in range(60))) for i in range(300)]
    scored = hidden_markov.score_texts(documents(rows), F.col("doc_id") % 10 > 1).where("not training").collect()
    assert len(scored) == 60
    # Knowing the language saves nearly one binary digit of every word.
    assert sum(r.score - r.base_score for r in scored) > 0.8 * 60 * 60 * math.log10(2)


@pytest.mark.parametrize("rows", [[], [(1, "never learned from"), (2, None)]])
def test_scores_without_training_texts(documents, rows):
    found = hidden_markov.score_texts(documents(rows), F.lit(False)).collect()
    assert len(found) == len(rows)
    assert all(r.train_tokens == r.n_known == 0 and r.base_score == 0 and math.isfinite(r.score) for r in found)


# ---------------------------------------------------------------- search


def expected_ranking(docs, queries, k):
    tokens = [(i, TERM.findall((t or "").translate(SMALL))) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in tokens), sum(len(w) for _, w in tokens)
    in_docs = Counter(t for _, words in tokens for t in set(words))
    asked = defaultdict(set)
    for item, text in queries:
        asked[item] |= set(TERM.findall((text or "").translate(SMALL)))
    out = []
    for item, terms in asked.items():
        scores = []
        for i, words in tokens:
            damping = 10 + 90 * len(words) * n_docs // n_terms
            counts = Counter(words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1))) * (10**9 * n // (1000 * n + 8 * damping))
                for t, n in counts.items()
                if t in terms
            )
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_equals_a_full_scoring(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 500)
    monkeypatch.setattr(lexical_search, "FIRST_STRETCH", 1)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 6)
    docs = [(2**62 + 7 * i, t) for i, t in enumerate(made_up(150, 4) + ODD_TEXTS)]
    docs += [(5, docs[3][1]), (5, docs[3][1]), (None, docs[3][1]), (4, "needle")]
    queries = [(1, docs[3][1]), (2, "needle été"), (2, "7"), (3, None), (4, "no such"), (None, "MASS maß"), (5, "the of data x1 7 end row")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical_search.rank_documents(documents(docs), items, k=7)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(expected_ranking(docs, queries, 7), key=key)


@pytest.mark.parametrize("seed", range(20))
def test_reading_stops_with_final_scores(seed):
    draw = np.random.default_rng(seed)
    lists = []
    for _ in range(draw.integers(1, 6)):
        docs = draw.permutation(300)[: draw.integers(1, 300)]
        lists.append((docs, np.sort(draw.integers(0, 50, len(docs)))[::-1]))
    full = np.zeros(300, np.int64)
    for docs, impacts in lists:
        full[docs] += impacts
    least = int(draw.integers(0, 60))
    chosen, scores = lexical_search.read_lists(lists, 300, 10, least)
    assert (full[chosen] == scores).all()
    assert set(np.flatnonzero(full >= max(1, least, np.sort(full)[-10]))) <= set(chosen)


def test_search_without_documents_or_queries(spark, documents):
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.rank_documents(documents([]), items).count() == 0
    assert lexical_search.rank_documents(documents([(1, "some words")]), items.where("item_id = 2")).count() == 0
