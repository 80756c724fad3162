"""Every stage of the corpus pipeline, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from starmart.llm.tables import stored

STAGES = dict(corpus_pipeline.STAGES)


def texts(n: int, words: str, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words.split(), k=30)) for _ in range(n)]


ENGLISH = texts(60, "the house and this water with other people they think where night should be over there", 1)
GERMAN = texts(60, "das haus und dieses wasser mit anderen menschen wir denken wo nacht sollte sein über dort", 2)


def kept(docs) -> list[int]:
    return sorted(r.doc_id for r in docs.collect())


def test_order():
    assert list(STAGES) == ["language", "exact copies", "near copies", "mix", "encode"]


def test_documents_in_no_known_language_go(spark, documents):
    rows = [(i, t, "en") for i, t in enumerate(ENGLISH)] + [(100 + i, t, "de") for i, t in enumerate(GERMAN)]
    odd = [(900, None), (901, ""), (902, "12 + 30 = 42!"), (903, "ეს ტექსტი სხვა დამწერლობითაა")]
    docs = documents(rows + odd)
    found = STAGES["language"](spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == [r[0] for r in rows]


def test_a_corpus_without_labels_passes_whole(spark, documents):
    docs = documents(list(enumerate([*ENGLISH, None, "42"])))
    assert kept(STAGES["language"](spark, docs, "")) == list(range(62))


def test_copies_leave_one_document(spark, documents):
    near = " ".join(ENGLISH)
    docs = documents([(1, near), (2, near.upper()), (3, near + " end"), (4, GERMAN[0]), (5, None), (6, "")])
    exact = STAGES["exact copies"](spark, docs, "")
    assert kept(exact) == [2, 3, 4, 6]
    found = STAGES["near copies"](spark, stored(exact, "exact"), "")
    assert found.columns == docs.columns
    assert len(kept(found)) == 3 and {4, 6} < set(kept(found))


def test_stages_follow_each_other(spark, documents):
    rows = [(i, t, "en", "web") for i, t in enumerate(ENGLISH + ENGLISH[:20])] + [(100 + i, t, "de", "books") for i, t in enumerate(GERMAN)]
    docs = documents(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, ""), "stage")
        assert result.columns == docs.columns, name
        docs = result
    assert docs.select("source").distinct().count() == 2
    encoded = STAGES["encode"](spark, docs, "")
    assert encoded.count() == docs.count()


@pytest.mark.parametrize("name", list(STAGES))
def test_no_documents(spark, documents, name):
    assert STAGES[name](spark, documents([]), "").count() == 0
