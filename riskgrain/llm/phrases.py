"""Phrases whose words stand together more often than apart.

Words, pairs, triples and phrases of four words are each counted in a pass of their own, by 64-bit hashes. A phrase can
only be frequent if its parts are, so each pass leaves out what the one before found rare. Every block of texts sends
the hashes it counted, but a phrase's text is needed once: most frequent phrases get theirs from a small share of
the documents, and all documents are then searched for those that are not in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrain.llm import sieve
from riskgrain.llm.storage import saved, text_or_empty

LONGEST = 4
#: Each language's phrases are ranked in this many parts first, the best of each part then together.
PARTS = 64
#: A-Z are lower-cased; what ends a piece of text becomes END, which no word holds.
END = b"."
TO_WORDS = bytes(range(256)).lower()[:128].translate(bytes.maketrans(b".,;:!?\n\x0b\x0c\r", END * 10)) + bytes(range(128, 256))
#: An odd factor for polynomial hashes modulo 2**64.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SIEVE_BITS = 1 << 26
#: The first search for the texts of phrases takes one document in so many.
SHARE = 16

COUNTS = "lang string, hash long, count int"
TEXTS = "lang string, hash long, phrase string"


class Words:
    """The words of some texts of a language, numbered as they come; 0 stands at the end of each piece of text."""

    def __init__(self, texts: list[str], lang: str):
        numbers: dict[bytes, int] = defaultdict(lambda: len(numbers))
        numbers[END] = 0
        found = [np.zeros(1, np.int32)]
        for text in texts:
            words = text.encode("utf-8", "replace").translate(TO_WORDS).replace(END, b" . ").split()
            words.append(END)
            found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        self.ids = np.concatenate(found)
        self.names = list(numbers)
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(n, 42) for n in self.names), np.uint64, len(self.names))  # as Spark's xxhash64
        self.lang = np.uint64(xxhash.xxh64_intdigest(lang.encode("utf-8", "replace"), 42))

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each place on. Those of phrases differ between languages."""
        out = np.full(max(len(self.ids) - length + 1, 0), self.lang if length > 1 else 0, np.uint64)
        for i in range(length):
            out = out * FACTOR + self.hashes[self.ids[i : i + len(out)]]
        return out

    def starts(self, length: int, size: int, known: bytes) -> np.ndarray:
        """Where ``length`` words of one piece start whose runs of ``size`` words are all in the sieve ``known``."""
        n = max(len(self.ids) - length + 1, 0)
        good = np.logical_and.reduce([self.ids[i : i + n] != 0 for i in range(length)])
        if size:
            held = sieve.holds(known, self.runs(size))
            good = np.logical_and.reduce([good] + [held[i : i + n] for i in range(length - size + 1)])
        return np.flatnonzero(good)


def hashed_counts(words: Words, length: int, known: bytes) -> pd.DataFrame:
    """(hash, count) of the runs of ``length`` words that may be frequent, as the sieve has their parts of one word less."""
    runs, counts = np.unique(words.runs(length)[words.starts(length, length - 1, known)], return_counts=True)
    return pd.DataFrame({"hash": runs.view(np.int64), "count": counts.astype(np.int32)})


def texts(words: Words, wanted: bytes) -> pd.DataFrame:
    """(hash, phrase) of the phrases of two words and more that the sieve has."""
    names = np.array([n.decode("utf-8", "replace") for n in words.names], object)
    out = []
    for length in range(2, LONGEST + 1):
        at = words.starts(length, length, wanted)
        runs, first = np.unique(words.runs(length)[at], return_index=True)
        phrase = names[words.ids[at[first]]]
        for i in range(1, length):
            phrase = phrase + " " + names[words.ids[at[first] + i]]
        out.append(pd.DataFrame({"hash": runs.view(np.int64), "phrase": phrase}))
    return pd.concat(out)


def by_language(docs: DataFrame, make: Callable[[Words], pd.DataFrame], schema: str, chars: int) -> DataFrame:
    """What ``make`` gives for the words of about ``chars`` characters of texts at a time, each language on its own."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in batch.itertuples(index=False):
                texts[lang].append(text)
                size += len(text)
                if size >= chars:
                    yield from (make(Words(some, lang)).assign(lang=lang) for lang, some in texts.items())
                    texts.clear()
                    size = 0
        yield from (make(Words(some, lang)).assign(lang=lang) for lang, some in texts.items())

    return docs.mapInPandas(work, schema)


def collocations(docs: DataFrame, top: int = 2000, least: int = 30, cover: int = 80, lang_col: str = "lang", text_col: str = "text",
                 block_chars: int = 1 << 24) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    Words are what blanks and tabs separate, with A-Z in lower case; phrases don't reach over
    ``. , ; : ! ?`` or line ends. ``a`` is how often the phrase occurs, at least ``least`` times.
    Cut in two, its parts occur ``l`` and ``r`` times, and its score is 2,000,000 a div (l + r) at
    the cut where that is lowest, the first of equals. ``n`` counts all words of the language.
    Phrases that lie in a longer one with at least ``cover`` percent of their count are left out,
    also if that one is. Equal scores go by ``a``, the more frequent first, then by the phrase's bytes.

    A null language counts as ``und``; null and empty texts have no words. Repeated rows count
    as often as they stand; other columns play no part.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), text_or_empty(text_col).alias("text"))
    known = often = None
    for length in range(1, LONGEST + 1):
        counts = by_language(docs, lambda words, length=length, known=known: hashed_counts(words, length, known and known.value), COUNTS, block_chars)
        counts = counts.groupBy("lang", "hash") if length == 1 else counts.groupBy("hash")
        counts = counts.agg(F.sum("count").alias("a"))
        if length == 1:
            single = saved(counts, "words")
            counts = single.where(F.col("a") >= least)
        else:
            counts = saved(counts.where(F.col("a") >= least), "counts")
            often = counts if often is None else often.union(counts)
        if length < LONGEST:
            known = sieve.build(counts, F.col("hash"), SIEVE_BITS)

    merged, missing = None, often
    for some in (docs.where(F.pmod(F.xxhash64("text"), F.lit(SHARE)) == 0), docs):
        wanted = sieve.build(missing, F.col("hash"), SIEVE_BITS)
        found = by_language(some, lambda words, wanted=wanted: texts(words, wanted.value), TEXTS, block_chars).distinct()
        found = saved(found.join(missing, "hash"), "phrases")
        missing = missing.join(found, "hash", "left_anti")
        merged = found if merged is None else merged.union(found)

    words = F.split("phrase", " ")
    cuts = merged.withColumn("words", words).select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    first, rest = F.array_join(F.slice("words", F.lit(1), F.col("k")), " "), F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", (F.size("words") - 1 == F.col("k")).alias("last"), first.alias("first"), rest.alias("rest"))

    # The longer phrases that matter have one word more, before or behind.
    inner = cuts.where("last").select("lang", F.col("first").alias("phrase"), "a").union(cuts.where("k = 1").select("lang", F.col("rest").alias("phrase"), "a"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))

    def word(hashed: Column) -> Column:  # no phrase starts with a blank
        return F.concat(F.lit(" "), hashed.cast("string"))

    frequent = merged.select("lang", "phrase", "a").union(single.where(F.col("a") >= least).select("lang", word(F.col("hash")), "a"))
    parts = cuts
    for part, count in (("first", "l"), ("rest", "r")):
        key = F.when(F.contains(part, F.lit(" ")), F.col(part)).otherwise(word(F.xxhash64(part)))
        parts = parts.withColumn(part, key).join(frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    total = single.groupBy("lang").agg(F.sum("a").alias("n"))
    score = F.expr("cast(2000000 as decimal(20, 0)) * a div (l + r)")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {cover} * a").join(total, "lang")
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        kept = kept.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return kept.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
