"""Collocations against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from riskgrain.llm import phrases


def brute_force(docs: list[tuple], top: int, least: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside: Counter = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        rows = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * inside[p] < 80 * a or not inside[p]:
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_equal_brute_force(table):
    rng = random.Random(3)
    names = ["a", "New", "york", "city", "é", "\x1c", "日本", "b\xa0c", "of", "the", "x-y"]
    joints = [" ", "  ", "\t", " ", " ", ". ", "\n", "\x0b", ";", " \x85 "]
    docs = [(rng.choice(["en", "de", None, "und"]), "".join(rng.choice(names[: rng.choice([3, 11])]) + rng.choice(joints) for _ in range(rng.choice([0, 2, 40, 200])))) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("en", "new york city " * 3000), ("xx", "only once")] + [("de", "one two three four five")] * 9
    for top, least, chars in ((1000, 9, 1), (12, 5, 1 << 20)):
        got = phrases.collocations(table(docs, "lang string, text string"), top, least, block_chars=chars).collect()
        assert sorted(map(tuple, got)) == brute_force(docs, top, least)
    assert phrases.collocations(table([], "lang string, text string")).count() == 0


def test_phrases_found_by_chance_count_for_no_other(table, spark, monkeypatch):
    """Full bitmaps for pairs and triples let all through, which may cost time but no right counts."""
    build, built = phrases.sieve.build, []

    def crowded(rows, key, bits):
        built.append(build(rows, key, bits))
        return built[-1] if len(built) == 1 else spark.sparkContext.broadcast(b"\xff" * (bits // 8))

    monkeypatch.setattr(phrases.sieve, "build", crowded)
    docs = [("en", f"the old mill rare{i} mill the old. mill the, old mill") for i in range(40)]
    got = phrases.collocations(table(docs, "lang string, text string"), 1000, 30).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 1000, 30)


def test_few_blocks_send_the_text_of_a_phrase(table, monkeypatch):
    """Each document is a block of its own here, and all have the same frequent phrases."""
    by_language, made = phrases.by_language, []

    def kept(*args):
        made.append(by_language(*args))
        return made[-1]

    monkeypatch.setattr(phrases, "by_language", kept)
    docs = [("en", f"the old mill by the river, number{i}") for i in range(320)] + [("en", "rare but frequent")] * 30
    got = phrases.collocations(table(docs, "lang string, text string"), 1000, 30, block_chars=1).collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 1000, 30)
    with_text = [rows for rows in made if {"phrase", "rest"} & set(rows.columns)]
    assert 0 < sum(rows.count() for rows in with_text) < 320 * 3  # 12 phrases in 320 blocks
