"""Language, mixing, sharding, encoding and fingerprints on small invented documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from pyspark.sql import functions as F

from starmart.llm.features import fingerprint_column, fingerprints, likeness, rarity
from starmart.llm.language import language_of, learn_profiles
from starmart.llm.mixing import mix_documents, mix_report
from starmart.llm.pieces import Pieces, encode_documents
from starmart.llm.sharding import even_tree, grow, place, shard_documents


def _speech(syllables, rng, words=60):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts(documents):
    rng = random.Random(1)
    tongues = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["é", "eau", "ou"]}
    rows = [(i, _speech(s, rng), lang) for i in range(30) for lang, s in tongues.items()]
    profiles = learn_profiles(documents([*rows, (99, None, "aa"), (98, "ka", None)]))
    assert profiles.languages == ["aa", "bb", "cc"]
    asked = documents([(i, _speech(s, rng), lang) for i, (lang, s) in enumerate(tongues.items())])
    assert all(r.lang == r.g.lang and 0 < r.g.score <= 1 for r in asked.select("lang", language_of(profiles)("text").alias("g")).collect())
    odd = documents([(1, None), (2, ""), (3, "12 !? 3"), (4, "ka lo " * 400_000)])
    assert [r.g.lang for r in odd.select("doc_id", language_of(profiles)("text").alias("g")).orderBy("doc_id").collect()] == ["und"] * 3 + ["aa"]


def test_copies_of_a_text_do_not_change_what_is_learned(spark):
    texts = ["der hund und die katze", "ein haus am see", "wir gehen nach hause"]
    once = spark.createDataFrame([("aa", t, i) for i, t in enumerate(texts)], "lang string, text string, n int")
    often = once.join(spark.range(200_000), F.expr("id < 1 or n = 1"))
    want, got = learn_profiles(once), learn_profiles(often)
    assert got.languages == want.languages == ["aa"]
    assert (got.grams.tolist(), got.places.tolist()) == (want.grams.tolist(), want.places.tolist())


def test_no_profiles_without_labels(documents):
    profiles = learn_profiles(documents([]))
    assert documents([(1, "text")]).select(language_of(profiles)("text").alias("g")).first().g.lang == "und"


def test_mix_meets_targets_within_the_repetition_limit(documents):
    rng = random.Random(2)
    sizes = {"a": 20, "b": 400, "c": 400, None: 300}
    rows = [(i, _speech(["x"], rng, rng.randint(0, 30)), None, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = documents(rows)
    got = {r.doc_id: r for r in mix_report(docs, [5, 2, 1], 3, 11).collect()}
    source = {r[0]: r[3] for r in rows}
    total, held = sum(r.size for r in got.values()), Counter()
    for r in got.values():
        held[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    target = {source[i]: r.target for i, r in got.items()}
    size = {source[i]: r.source_size for i, r in got.items()}
    assert target["a"] == 3 * size["a"]  # held at the limit; b, c and NULL share the rest 2 : 1 : 5
    assert sum(target.values()) == pytest.approx(total)
    assert target["b"] == pytest.approx(2 * target["c"])
    assert all(abs(held[s] - target[s]) <= 30 for s in sizes)
    mixed = Counter(r.doc_id for r in mix_documents(docs, [5, 2, 1], 3, 11).collect())
    assert all(mixed[i] * r.size == r.taken for i, r in got.items())
    assert mix_documents(docs, [5, 2, 1], 3, 11).columns == docs.columns


def test_mix_of_nothing(documents):
    assert mix_report(documents([]), [5, 2, 1], 3, 11).count() == 0
    assert [r.taken for r in mix_report(documents([(1, None)]), [1], 3, 11).collect()] == [0]


def test_shards_are_even_gapless_and_grow_only_into_the_new_one(documents):
    rows = [(i, "é" * (i % 5)) for i in range(4000)] + [(None, None), (7, "again")]
    got = shard_documents(documents(rows), even_tree(8)).collect()
    by_shard = Counter(r.shard for r in got)
    assert len(by_shard) == 8 and min(by_shard.values()) > 400
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n))
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    assert 300 < sum(r.grown_shard == 8 for r in got) < 600
    assert {r.size for r in got if r.doc_id == 4} == {9}
    assert len({r.shard for r in got if r.doc_id == 7}) == 1


def test_every_further_shard_takes_rows_only_into_itself(spark):
    trees = [even_tree(n) for n in range(1, 22)]
    assert all(grow(a) == b for a, b in zip(trees, trees[1:], strict=False))
    ids = spark.range(3000).withColumn("id", F.col("id") * 1_000_003 - 2**62)
    for row in ids.select([place(t, F.col("id")).alias(f"s{len(t)}") for t in trees]).collect():
        assert row[0] == 0
        assert all(after in (before, n) for n, (before, after) in enumerate(zip(row, row[1:], strict=False), 1))


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_are_those_of_the_vocabulary_and_decode_to_the_text(model):
    rng = random.Random(3)
    chars = "aaeeinorstth  .,\n\t'-_0123▁é日😀(){}<>=\0ABC"
    texts = ["", " ", "  two", "a\n b\n\nc \n", "x" * 5000, "<s> </s> <0x41>", *("".join(rng.choices(chars, k=rng.randint(1, 60))) for _ in range(2000))]
    pieces = Pieces(model)
    got = pieces.encode(texts)
    assert got.to_pylist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert pieces.decode(got).to_pylist() == [t.replace("▁", " ") for t in texts]


def test_encoding_documents(documents, model):
    got = {r.doc_id: r for r in encode_documents(documents([(1, "Hello world"), (2, None), (3, "▁")]), model).collect()}
    assert got[1].n_tokens == 2 and got[2].token_ids == []
    assert got[1].round_trip and got[2].round_trip and not got[3].round_trip
    assert encode_documents(documents([]), model).count() == 0


def test_fingerprint_likeness_follows_the_shared_part(documents):
    rng = random.Random(4)
    texts = [_speech(["ka", "lo", "mi", "tu", "re", "sa"], rng, 700) for _ in range(12)]
    docs = documents([*enumerate(texts), (20, None), (21, ""), (22, "short"), (23, texts[0])])
    ranks = rarity(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", fingerprint_column(ranks)("text").alias("f")).collect()}
    assert got[23] == got[0] and got[20] == got[21] == "" and got[22]
    one, *others = [t.encode() for t in texts]
    halves = [one[: len(one) * k // 4] + others[0][len(one) * k // 4 :] for k in range(5)]
    near = [likeness(a, b) for a, b in zip([fingerprints([one], ranks)[0]] * 5, fingerprints(halves, ranks), strict=True)]
    assert near == sorted(near) and near[0] < 0.2 and near[4] == 1
    assert abs(near[3] - 0.75) < 0.15
    assert likeness(b"", b"") == 1 and likeness(b"", bytes.fromhex(got[0])) == 0
    assert np.array_equal(np.sort(ranks), np.arange(len(ranks)))
