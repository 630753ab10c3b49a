"""Near-duplicates, repeated passages, repeated lines and span hashes against brute force on small rows."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import xxhash
from pyspark.sql import functions as F

from riskgrain.llm import lines, simhash, spans, substrings
from riskgrain.llm.components import components

SCHEMA = "doc_id long, text string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_count_bits_over_half():
    rng = random.Random(1)
    for text in ["", " \t\n", "one", "One two", "a b c", "É é ß", " ".join(prose(rng, 400)), "a b c d", "w " * 700]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def roots_by_force(fps: list[int], distance: int) -> dict[int, set[int]]:
    groups = {f: {f} for f in fps}
    for a in fps:
        for b in fps:
            if (a ^ b).bit_count() <= distance and groups[a] is not groups[b]:
                merged = groups[a] | groups[b]
                for f in merged:
                    groups[f] = merged
    return groups


def test_links_join_what_brute_force_joins(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fps = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for c in centres for _ in range(8)}
    crowded = centres[0]  # many fingerprints around one
    fps |= {crowded ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)} | {0, (1 << 64) - 1}
    signed = {int(np.uint64(f).astype(np.int64)): f for f in fps}
    want = roots_by_force(sorted(fps), 2)
    for bucket in (8, 1000):
        found = simhash.links(spark.createDataFrame([(f,) for f in signed], "fp long"), 2, bucket=bucket)
        got = {f: {f} for f in fps}
        for a, b in found.collect():
            merged = got[signed[a]] | got[signed[b]]
            for f in merged:
                got[f] = merged
        assert got == want


def test_thresholds_keep_to_the_sum():
    rng = np.random.default_rng(0)
    sample = rng.integers(0, 1 << 63, 500, dtype=np.uint64) | np.uint64(0xFFFF)  # sixteen bits tell nothing
    for n in (500, 10**6, 10**9):
        parts = simhash.plan(sample, n, 2)
        assert sum(t + 1 for _, t, _ in parts) == 3
        assert all(a & b == 0 for i, (a, _, _) in enumerate(parts) for b, _, _ in parts[:i])


def test_near_duplicate_groups_of_odd_rows(table):
    text = "some words that say a thing or two about nothing much at all"
    rows = [(5, text), (3, text.upper()), (9, None), (7, ""), (7, ""), (None, text), (1, "other words"), (2, "x " * 5000)]
    got = simhash.near_duplicate_groups(table(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 3), (1, 1), (2, 2), (3, 3), (5, 3), (7, 7), (7, 7), (9, 7)]
    assert {r.fingerprint for r in got if r.doc_id in (7, 9)} == {"0" * 16}
    assert simhash.near_duplicate_groups(table([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays_as_it_was(table):
    text, other = "some words that say a thing or two about nothing much at all", "quite another text, with words of its own and more of them"
    rows = [(5, text), (3, text.upper()), (9, None), (7, ""), (7, ""), (None, text), (None, "no id here"), (None, "no id here"), (5, other), (6, other)]
    docs = table(rows, SCHEMA)
    got = simhash.without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text, r._id, r.row) for r in got.collect()), key=str) == [
        (3, text.upper(), "x", "x"), (5, other, "x", "x"), (7, "", "x", "x"), (None, "no id here", "x", "x")]
    assert simhash.without_near_duplicates(table([], SCHEMA)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200), (200, 201)]
    got = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def kept_by_force(docs: list[tuple[int | None, str | None]]) -> list[tuple]:
    words = [(i, (t or "").split()) for i, t in docs]
    first: dict[tuple, int] = {}
    for i, w in words:
        for k in range(len(w) - 49) if i is not None else ():
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = {j for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((i, len(w), len(gone), sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(table):
    rng = random.Random(3)
    passages = [prose(rng, n) for n in (49, 50, 51, 80, 300)]
    docs = []
    for i in range(60):
        parts = [prose(rng, rng.randint(0, 60)) for _ in range(3)]
        docs.append((i, " ".join(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randint(0, 9) :] + parts[2])))
    docs += [(100, docs[4][1]), (101, docs[4][1]), (101, docs[4][1]), (102, None), (103, ""), (None, docs[5][1]), (104, "same " * 400), (90, "same " * 300)]
    for options in ({}, {"shard_segments": 10}, {"shard_segments": 2}):
        got = substrings.remove_repeated_passages(table(docs, SCHEMA), **options).drop("kept").collect()
        assert sorted(map(tuple, got), key=str) == kept_by_force(docs)
    assert substrings.remove_repeated_passages(table([], SCHEMA)).count() == 0


def test_index_counts_every_pattern():
    rng = np.random.default_rng(4)
    letters = rng.integers(1, 4, 600)
    letters[::7] = 0
    index = substrings.FmIndex(np.append(letters, 0), 4)
    patterns = rng.integers(1, 4, (50, substrings.LETTERS))
    low, high = index.search(patterns)
    text = "".join(map(str, letters))
    assert [sum(text.startswith(p, i) for i in range(len(text))) for p in ("".join(map(str, r)) for r in patterns)] == (high - low).tolist()


def test_repeated_lines_go_from_later_documents(table):
    rng = random.Random(5)
    block = [" ".join(prose(rng, 6)) for _ in range(12)]
    own = [[" ".join(prose(rng, 6)) for _ in range(4)] for _ in range(5)]
    docs = [(i, "\n".join(own[i][:2] + block + own[i][2:])) for i in range(4)]
    docs += [(8, "\n".join(own[4])), (9, None), (10, ""), (None, "\n".join(block)), (11, "one\n\n\n\none")]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(table(docs, SCHEMA)).collect()}
    assert got[0].text == docs[0][1] and got[8].text == docs[4][1] and got[9].text is None and got[10].text == ""
    for i in (1, 2, 3):
        left = got[i].text.split("\n")
        assert set(own[i]) <= set(left) and 6 <= got[i].lines_removed == 16 - len(left)
        assert left == [x for x in docs[i][1].split("\n") if x in left]
    assert got[None].lines_removed >= 6
    assert lines.remove_repeated_lines(table([], SCHEMA)).count() == 0


def lines_by_force(docs: list[tuple[int, str]]) -> dict[int, str]:
    """The texts without the lines of neighbour pairs that also stand earlier."""
    first, kept = {}, {}
    for doc, text in sorted(docs):
        rows = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(rows, rows[1:])):
            at = first.setdefault(pair, (doc, i))
            if at[0] != doc or i > at[1] + 1:
                gone |= {i, i + 1}
        kept[doc] = "\n".join(x for i, x in enumerate(rows) if i not in gone)
    return kept


def test_shared_runs_go_from_end_to_end(table):
    rng = random.Random(9)
    line = lambda: " ".join(prose(rng, 6))
    shared = [[line() for _ in range(n)] for n in (2, 2, 3, 5, 9, 30)]
    own = {i: [line() for _ in range(6)] for i in range(60)}
    docs = [(i, "\n".join(own[i][:3] + shared[i % 6] + own[i][3:])) for i in range(60)]
    got = {r.doc_id: r for r in lines.remove_repeated_lines(table(docs, SCHEMA)).collect()}
    assert all(got[i].text == ("\n".join(own[i]) if i > 5 else docs[i][1]) for i in range(60))
    assert all(got[i].lines_removed == (len(shared[i % 6]) if i > 5 else 0) for i in range(60))

    few = [(i, "\n".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 12)))) for i in range(60)] + [(70, "\n".join("zzzzzyxyxyx")), (71, "z\nz")]
    for divisor in (1, 3, 100):
        assert {r.doc_id: r.text for r in lines.remove_repeated_lines(table(few, SCHEMA), divisor=divisor, least_words=0).collect()} == lines_by_force(few)


def test_lines_that_only_share_a_hash_stay(table, monkeypatch):
    strong = lines.digest
    # Made-up weak hash: lines with the same first letter can't be told apart at first.
    monkeypatch.setattr(lines, "digest", lambda text, seed=0: strong(text if seed else F.substring(text, 1, 1)))
    notice = "a notice that stands in two texts\nbut has the letters of the others"
    docs = [(1, "all of this stands only here\nbecause nobody else wrote it"), (2, "another text with other words\nbut with the same letters"), (3, notice), (4, "own\n" + notice)]
    got = {r.doc_id: r.text for r in lines.remove_repeated_lines(table(docs, SCHEMA)).collect()}
    assert got == dict(docs) | {4: "own"}


def test_the_form_of_texts_stays(table):
    # Made-up paragraphs, code and tables that share only blank lines, brackets and table heads.
    prose_text = "First we met.\n\n\nThen we {}.\n\n\nIn the end we left."
    code = "if ({0}) {{\n  {0}();\n    }}\n  }}\n}}\n\nrun({0});\n    }}\n  }}\n}}"
    listing = "| name | price |\n|---|---|\n| {} | 3 |\n\n| name | price |\n|---|---|\n| {} | 4 |"
    docs = [(i, form.format(word, word)) for i, (form, word) in enumerate((f, w) for f in (prose_text, code, listing) for w in ("ate", "sang", "ran"))]
    notice = "This notice stands at the end of very many texts\nand says the same each time it does."
    docs += [(20, "one text\n" + notice), (21, "two text\n\n" + notice + "\n\nmore"), (22, "\n".join(["a line"] * 3000))]
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.remove_repeated_lines(table(docs, SCHEMA, clash=("lines_removed", "_id", "row"))).collect()}
    assert all(got[i] == (text, 0) for i, text in docs[:10])
    assert got[21] == ("two text\n\n\nmore", 2) and got[22] == ("a line\na line", 2998)


def test_prefix_hashes_answer_spans():
    rng = random.Random(6)
    text = "".join(rng.choices("abé𝄞", k=500))
    a, b = spans.Prefixes(text), spans.Prefixes("zz" + text[100:300] + "q")
    assert a.span(100, 300) == b.span(2, 202) != a.span(101, 301)
    assert spans.common_extension(a, 100, b, 2) == 200 and spans.common_extension(a, 0, a, 0) == 500
    assert spans.common_extension(spans.Prefixes(""), 0, a, 0) == 0


def test_edit_report_of_odd_rows(table):
    rng = random.Random(7)
    rows = [(i, " ".join(prose(rng, rng.randint(0, 300)))) for i in range(50)] + [(60, None), (61, ""), (62, "𝄞" * 9), (63, rows_text := "x" * 30000), (64, rows_text)]
    got = {r.doc_id: r for r in spans.edit_report(table(rows, SCHEMA)).collect()}
    texts = [t or "" for _, t in rows]
    for k, (i, _) in enumerate(rows):
        was, after = texts[k], texts[(k + 1) % len(rows)]
        edited = was[: len(was) - len(was) // 4] + after[: len(was) // 4]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(was), sha256(edited.encode()).hexdigest())
        assert (got[i].edited_fingerprint == got[i].fingerprint) == (edited == was)
    assert got[63].near_next == 1 and got[63].fingerprint == got[64].fingerprint and got[60].near_next == 1
    assert spans.edit_report(table([(1, "abc"), (None, "d"), (1, "abc")], SCHEMA)).count() == 3
    assert spans.edit_report(table([], SCHEMA)).count() == 0
