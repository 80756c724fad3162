"""Exact and near copies, against brute force."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starmart.llm import simhash as S
from starmart.llm.components import connected_components
from starmart.llm.exact_dedup import CuckooFilter, drop_copies, find_copies, live_digests, update_index, with_digests

ROWS = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (2, "É"), (4, "é"), (6, None), (7, ""), (8, "x" * 300_000)]


def test_largest_id_of_equal_texts_stays(documents):
    got = {r.doc_id: r for r in find_copies(documents(ROWS)).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 5, 5: 5, 3: 5, 2: 2, 4: 4, 6: 7, 7: 7, 8: 8}
    assert {i for i, r in got.items() if r.kept} == {5, 2, 4, 7, 8}
    assert got[1].group_size == 3 and got[6].group_size == 2
    assert got[1].text_sha256 == hashlib.sha256(b"same text").hexdigest()


def test_dropping_copies_keeps_columns_and_one_of_repeated_rows(documents):
    docs = documents([*ROWS, (8, "x" * 300_000), (None, "no id"), (None, "no id")])
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5, 7, 8]


def test_empty_table(documents):
    empty = documents([])
    assert find_copies(empty).count() == 0 and drop_copies(empty).count() == 0
    assert S.near_duplicates(empty, 4, 4).count() == 0


def test_filter_finds_all_it_holds_until_deleted():
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(3000)]
    cuckoo = CuckooFilter(1024)
    assert all(map(cuckoo.insert, digests))
    assert all(d in cuckoo for d in digests)
    for d in digests[:1500]:
        cuckoo.delete(d)
    assert all(d in cuckoo for d in digests[1500:])
    assert sum(d in cuckoo for d in digests[:1500]) < 15


def test_index_takes_inserts_and_deletes_and_grows(spark, documents):
    first = with_digests(spark.range(20_000).selectExpr("id as doc_id", "cast(id as string) text"))
    index = update_index(None, 2, inserts=first)  # 10,000 digests a shard overflow the first filter
    changed = update_index(
        index,
        2,
        inserts=with_digests(documents([(50_000, "7"), (50_001, "new")])),
        deletes=with_digests(documents([(0, "8"), (0, "unknown")])),
    )
    live = {r.digest: r for r in live_digests(changed).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).digest()
    assert len(live) == 20_000
    assert digest("8") not in live and digest("new") in live
    assert live[digest("7")].keep_id == 50_000 and live[digest("7")].copies == 2


def _near_pairs(prints, max_bits):
    return [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits]


def _roots(nodes, pairs):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def _clustered_prints(seed):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(40)]
    near = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    return sorted(near)


@pytest.mark.parametrize(("max_bits", "block"), [(0, 20_000), (4, 20_000), (4, 3), (6, 20_000)])
def test_links_connect_what_all_near_pairs_connect(spark, monkeypatch, max_bits, block):
    monkeypatch.setattr(S, "POSTING_BLOCK", block)  # 3: nearly all lists are split
    prints = _clustered_prints(max_bits)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = S.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()
    got = _roots(prints, [(r.a % 2**64, r.b % 2**64) for r in links])
    assert got == _roots(prints, _near_pairs(prints, max_bits))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 140)} | {201: 200}
    assert {n: r for n, r in got.items() if n != r} == want


def test_near_copies_share_a_component_and_one_stays(documents):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text), (4, text + " more"), (3, "something else entirely, of nine words or so, here"), (5, None), (6, " \n")]
    docs = documents([*rows, (4, text + " more")])
    got = {r.doc_id: r for r in S.near_duplicates(docs, 4, 4).collect()}
    assert got[9].component_id == 4 and got[3].component_id == 3
    assert got[5].fingerprint == "0" * 16 and got[6].component_id == 5
    assert sorted(r.doc_id for r in S.drop_near_duplicates(docs, 4, 4).collect()) == [3, 4, 5]
