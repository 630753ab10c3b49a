"""Archives, packing, quality scores, page text, leaks and tool calls on small rows."""

from __future__ import annotations

import hashlib
import io
import json
import random
import zlib

import numpy as np
import pytest
import zstandard
from pyarrow import fs

from riskgrain.llm import leaks, packing, pages, quality, tool_calls, warc
from riskgrain.llm.storage import new_folder

PAGES = "page_id long, url string, html string"


def test_archive_round_trip(spark, table):
    big, small = "<p>é</p>" * 200, "<p>short</p>"
    rows = [(1, "http://a.example/ x", big), (2, None, big), (5, "http://b.example", big), (3, "u", small), (4, "u", small), (6, "u", None), (None, "u", big), (7, "u", ""), (8, "u", "\r\n\r\n" * 400)]
    folder = f"file://{new_folder(spark, 'test')}"
    index = warc.write_archive(table(rows, PAGES), folder, frame_size=1500)
    got = sorted(warc.read_records(index).collect(), key=lambda r: r.page_id or 0)
    assert [(r.page_id, r.record_type, r.refers_to) for r in got] == [
        (None, "revisit", 5), (1, "revisit", 5), (2, "revisit", 5), (3, "response", None), (4, "response", None), (5, "response", None), (6, "response", None), (7, "response", None), (8, "response", None)]
    html = {i: (h or "").encode() for i, _, h in rows}
    assert all((r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest()) for r in got)
    assert all(bytes(r.payload) == html[r.page_id] for r in got if r.record_type == "response")
    one = warc.read_records(index.where("page_id = 5")).collect()
    assert [bytes(r.payload) for r in one] == [big.encode()]

    path = index.first().path
    system, name = fs.FileSystem.from_uri(path)
    data = system.open_input_file(name).read()
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert len(whole) == sum(plain for _, plain in warc.seek_table(path)) and whole.startswith(b"WARC/1.1\r\n")
    assert warc.read_records(warc.write_archive(table([], PAGES), folder)).count() == 0


def test_repeated_page_rows_are_responses(table):
    rows = [(9, "u", "x" * 2000)] * 2 + [(None, "u", "y" * 2000)] * 2
    assert [r.record_type for r in warc.archive_and_read(table(rows, PAGES)).collect()] == ["response"] * 4


def test_word_ids_equal_the_tokenizers(tokenizer_file):
    words = packing.WordIds(tokenizer_file)
    for text in ["", " ", "It's 5kg, isn't it?", "<|endoftext|> a<|startoftext|>b", "Ça ça̧ ² x²y µ ß İ ı ŉ ﬁ Σας", "\x00 a\x1cb \x85c d", "a'S 'Ll ..'re", "日本語 text", "x" * 3000]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(table, tokenizer_file):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["one", "two", "Three,", "été"], k=rng.choice([0, 3, 50, 200, 900])))) for i in range(200)] + [(500, None), (None, "a b"), (1, "again")]
    size = 256
    got = packing.pack(table(rows, "doc_id long, text string"), tokenizer_file, 2, size=size, open_windows=8).collect()
    words, docs, sequences = packing.WordIds(tokenizer_file), {}, {}
    for r in got:
        docs.setdefault((r.doc_id, r.doc_tokens), []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    want = {(i, len(ids) // 4): ids for i, t in rows for ids in [words.encode(t or "") + (2).to_bytes(4, "little")]}
    assert docs.keys() == want.keys()
    for key, pieces in docs.items():
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert p.start == at and p.ids_crc32 == zlib.crc32(want[key][4 * at : 4 * (at + p.length)])
            at += p.length
        assert at == key[1]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
    total = sum(n for _, n in want)
    assert len(sequences) * size < 1.1 * total + size
    assert packing.pack(table([], "doc_id long, text string"), tokenizer_file, 2).count() == 0


def test_quality_is_learnt_and_held_out(spark, table):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    rows = [(i, " ".join(word() + ("##" if i % 3 == 0 else "") for _ in range(40))) for i in range(600)] + [(1000, None), (1001, ""), (None, "abc")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.quality_scores(table(rows, "doc_id long, text string"), labels).collect()}
    assert len(got) == 603 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i].held_out for i in held) and sum(got[i].held_out for i in range(600)) == len(held)
    assert np.mean([got[i].predicted == (i % 3 > 0) for i in held]) > 0.97
    for odd in (labels.where("quality = 1"), labels.where("false")):
        assert quality.quality_scores(table(rows, "doc_id long, text string"), odd).where("score is null").count() == 0


HEAD = "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body>"


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    (HEAD + "<nav><a>menu</a></nav><article><h1>A &amp; B</h1><p><b>one\n two<br><p>th<i>ree</i></p></article><footer>&copy;</footer>", "A & B\none two\nthree"),
    ("<div class='sidebar left'>no</div><div class=\"has-sidebar\">yes</div><form><p>no</form>tail &lt;", "yes\ntail <"),
    ("<article><p>kept<div id=comments><p>no</p></div><div class='ad-slot'>no</div><ul><li>x<li>y</ul><p>end", "kept\nx\ny\nend"),
    ("plain text &am", "plain text &am"),
    ("<header class=x>no</header><div class=site-header>no</div><ul class=main-nav><li>no</ul><p>yes</p><div class=site-footer>no</div><div id=post-comments>no</div>", "yes"),
    ("<article><p>a</p><section class=related-work>b</section><section class='notice-period'>c</section><div class=user-comments>no</div></article>", "a\nb\nc"),
    ("<main><p title=\"a>b\">q</p><!-- <p>no</p> --></main><p>outside</p>", "q"),
])
def test_main_text(html, text):
    assert pages.main_text(html) == text


def test_template_texts_are_the_hosts(table):
    notice = "<p>This notice stands on every page.</p>"
    rows = [(i, "http://one.example/%d" % i, f"<article><h1>Title {i}</h1>{notice}<p>Text {i % 7}</p></article>") for i in range(40)]
    rows += [(100, "http://two.example", f"<article>{notice}</article>"), (101, None, None), (None, "no url", "<p>x</p>")]
    got = {r.page_id: r for r in pages.extract(table(rows, PAGES)).collect()}
    assert all(got[i].text == f"Title {i}\nText {i % 7}" for i in range(40))
    assert (got[100].text, got[101].text, got[101].n_chars, got[None].text) == ("This notice stands on every page.", "", 0, "x")


def test_article_slot_is_found_without_known_names(table):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows, want = [], {}
    for host in range(3):
        outer, menu, box, body, aside = (f"x{word()}" for _ in range(5))
        for i in range(30):
            parts = [prose(30) for _ in range(rng.randint(2, 5))]
            text = "".join(f"<p>{p}</p>" for p in parts)
            html = f"<{outer}><{menu}><a>{word()}</a> <a>{word()}</a></{menu}><{box} class={aside}>{prose(4)}</{box}><div class={body}>{text}</div><{box}>{prose(3)}</{box}></{outer}>"
            rows.append((100 * host + i, f"http://h{host}.example/{i}", html))
            want[100 * host + i] = "\n".join(parts)
    got = {r.page_id: r.text for r in pages.extract(table(rows, PAGES)).collect()}
    assert got == want
    assert pages.extract(table(rows, PAGES).where("false")).count() == 0


def test_very_deep_and_long_pages(table):
    deep = "<article>" + "<p><b>word <br>" * 3000 + "</article>"
    got = pages.extract(table([(1, "http://a.example", deep), (2, "http://a.example", "<p>" + "long " * 300_000)], PAGES)).collect()
    assert {r.page_id: len(r.text.split()) for r in got} == {1: 3000, 2: 300_000}


def test_copies_and_common_headings_are_no_template(table):
    copy = "<html><head><link rel='canonical' href='/%d'></head><article><h1>One page</h1><p>Under many urls.</p></article>"
    rows = [(i, f"http://copies.example/{i}", copy % (i % 30)) for i in range(60)]
    rows += [(100 + i, f"http://cook.example/{i}", f"<article><h1>Dish {i}</h1><h2 class='x'><b>Ingredients</b></h2><p>Salt {i}</p><p>Printed from our kitchen</p></article>") for i in range(30)]
    got = {r.page_id: r.text for r in pages.extract(table(rows, PAGES)).collect()}
    assert all(got[i] == "One page\nUnder many urls." for i in range(60))
    assert all(got[100 + i] == f"Dish {i}\nIngredients\nSalt {i}" for i in range(30))


QUESTION = "A farmer named Maria sells 12 eggs and then buys 12 kg of flour for her oldest friend Maria in the village."


def test_leaks_with_other_values(spark, table):
    new = QUESTION.replace("12", "77").replace("Maria", "Pavel").replace("kg", "lb")
    mixed = QUESTION.replace("12", "77", 1).replace("Maria", "Pavel", 1)
    filler = "words that nobody would ever mistake for a question about farms " * 3
    rows = [(1, filler + QUESTION), (2, f"{filler}\n{new} {filler}"), (3, filler + mixed), (4, filler), (5, None), (6, ""), (None, new), (7, QUESTION[:30]), (2, filler)]
    bench = spark.createDataFrame([(10, QUESTION), (10, QUESTION), (11, None), (12, "short one"), (None, filler)], "item_id long, text string")
    for limit in (0, 1000):
        got = leaks.leak_report(table(rows, "doc_id long, text string"), bench, broadcast_rows=limit).collect()
        assert sorted((r.doc_id or 0, r.contaminated, *r["items"]) for r in got) == [(0, True, 10), (1, True, 10), (2, False), (2, True, 10), (3, False), (4, False), (5, False), (6, False), (7, False)]
    docs = table(rows, "doc_id long, text string")
    kept = leaks.without_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7]


def found_in(spark, table, text: str, question: str) -> bool:
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    return leaks.leak_report(table([(1, text)], "doc_id long, text string"), bench).first().contaminated


def test_lone_punctuation_moves_no_values(spark, table):
    dashed = QUESTION.replace(" and then", " - and = then")
    for text in (f" farms - and more  & more {QUESTION}", f"farms\n\n- {dashed}", dashed):
        assert found_in(spark, table, text, QUESTION) and found_in(spark, table, text, dashed)


def test_different_values_may_become_the_same(spark, table):
    question = "A train goes {} km in {} hours and then {} km in {} hours, so how fast is it on the whole way?"
    assert found_in(spark, table, question.format(80, 4, 80, 2), question.format(60, 2, 90, 3))
    assert not found_in(spark, table, question.format(80, 4, 70, 2), question.format(60, 2, 60, 3))


def test_short_questions_are_found_word_for_word(spark, table):
    bench = spark.createDataFrame([(1, "What is the capital city of Australia?"), (2, "15 * 7 + 12 - 4 / 2"), (3, "?")], "item_id long, text string")
    rows = [(1, "So:\n\"what is  the capital city of Australia\", they ask"), (2, "(15 * 7 + 12 - 4 / 2) is 115"), (3, "What is the capital city of Austria? 15 * 7 - 12 + 4 / 2"), (4, "?")]
    got = {r.doc_id: r["items"] for r in leaks.leak_report(table(rows, "doc_id long, text string"), bench).collect()}
    assert got == {1: [1], 2: [2], 3: [], 4: []}


@pytest.mark.parametrize(("arguments", "schema", "problem"), [
    ('{"s":"\\ud83d"}', "{}", "arguments are not JSON"), ("NaN", "{}", "arguments are not JSON"), (None, "{}", "arguments are not JSON"), ("[" * 100_000, "{}", "arguments are not JSON"),
    ("1", "true", None), ("1", "false", "$: not allowed"), ("1", "3", "schema is neither an object nor a truth value"), ("1", "{", "schema cannot be read"),
    ("1", '{"type":"whole"}', "schema has the unknown type whole"), ('"a"', '{"pattern":"b"}', "schema has pattern, which is not checked"), ("1", '{"minimum":"x"}', "schema cannot be read"),
    ('"ab"', '{"maxLength":1}', "$: too short or too long"), ('{"a":1}', '{"additionalProperties":{"type":"string"}}', "$.a: not of type string"), ('{"a":1}', '{"const":{"a":1}}', None),
])
def test_odd_arguments_and_schemas(arguments, schema, problem):
    text, found = tool_calls.message("i", "f", arguments, schema, "r")
    assert found == problem and json.loads(text.encode())["id"] == "i"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    schema = json.dumps({"type": "object", "required": ["n"], "properties": {"n": {"type": "integer", "maximum": 9}}, "additionalProperties": False})
    calls = [("c", "b", 1, "f", '{"n": 1}', "a"), ("c", "a", 2, "f", '{ "n":2.5}', None), ("c", "d", 0, "f", '{"n":3,"m":1}', "b"), ("c", "x", 5, "f", '{"n":3}', "y"), ("c", "y", 6, "f", '{"n":3}', "x"),
             ("c", "e", 7, "g", "{", "gone"), ("k", "a", 1, "f", '{"n":4}', None), ("k", "a", 3, "f", "{}", None), (None, "a", 1, "f", "{}", None)]
    results = [("c", i, 9, f"r{i}") for i in "abxyez"] + [("k", "a", 1, None)]
    got = tool_calls.link_tool_calls(spark.createDataFrame(calls, "chat string, call_id string, turn int, tool string, arguments string, after string"),
                                     spark.createDataFrame(results, "chat string, call_id string, turn int, content string"),
                                     spark.createDataFrame([("f", schema)], "tool string, schema string")).orderBy("chat", "position").collect()
    assert [(r.chat, r.position, r.call_id, r.problem) for r in got] == [
        ("c", 0, "a", "$.n: not of type integer"), ("c", 1, "e", "unknown tool"), ("c", 2, "b", None), ("c", 3, "d", "$.m: not allowed"),
        ("c", 4, "x", "calls wait for each other"), ("c", 5, "y", "calls wait for each other"), ("k", 0, "a", None)]
    assert got[2].message == '{"arguments":{"n":1},"id":"b","result":"rb","tool":"f"}'
