"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from riskgrain.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    bags = [(doc, Counter(words(text))) for doc, text in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, []).extend(words(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in wanted if t in bag)
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, i + 1, None if no_id else doc, -s) for i, (s, no_id, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("top", "options"), [(3, {"bundle_items": 4, "block_docs": 7}), (10, {"block_chars": 400}), (1, {})])
def test_search_equals_brute_force(table, top, options):
    rng = random.Random(top)
    names = [f"w{i}" for i in range(60)] + ["É", "日本", "İx", "THE", "the", "a-b_c", "9x"]
    weights = [1 / (i + 1) for i in range(len(names))]
    docs = [(i, " ".join(rng.choices(names, weights, k=rng.choice([0, 1, 5, 30, 200])))) for i in range(120)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (201, docs[3][1]), (None, docs[4][1]), (202, None), (203, "!?"), (204, "w1 " * 50_000)]
    items = [(i, " ".join(rng.choices(names, k=rng.choice([1, 4, 25])))) for i in range(12)] + [(3, "w5 w5 the"), (None, "w7"), (50, None), (51, "unheard of"), (52, "")]
    got = search.search(table(docs, "doc_id long, text string"), table(items, "item_id long, text string"), top, **options)
    assert sorted(map(tuple, got.collect()), key=repr) == brute_force(docs, items, top)


def test_empty_tables(table):
    docs, items = table([(1, "a b")], "doc_id long, text string"), table([(1, "a")], "item_id long, text string")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in search.search(docs, items).collect()] == [(1, 1, 1, 287 * (10**9 // 1800))]
