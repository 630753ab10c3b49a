"""Removal of long passages that an earlier document has as well, found with FM-indexes.

A passage counts from ``WINDOW`` words on. The letters of the indexes are blocks of ``BLOCK``
consecutive words, so a window is a string of five letters. Windows meet in an index only if they
may be equal: each goes to the shard of the least block hash it holds, and shards are built only
for hashes that occur in more than one document. Where too many different windows share that, they
are told apart by more of their least hashes, which equal windows share as well. In a shard, every window is searched backwards
over the wavelet matrix of the shard's Burrows-Wheeler transform.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import frame, saved, text_or_empty

WINDOW, BLOCK = 50, 10
LETTERS = WINDOW // BLOCK
#: Blocks that start in a window and end in it, and an odd factor for polynomial hashes modulo 2**64.
INSIDE = WINDOW - BLOCK + 1
FACTOR = 0x9E3779B97F4A7C15
LETTER_ROWS = "key long, part long, id long, letters binary"
PART_ROWS = "key long, part long, id long, base int, new_key long, new_part long, letters binary"


@cache
def _powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def block_hashes(words: list[bytes]) -> np.ndarray:
    """The hash of each ``BLOCK`` consecutive words."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(len(words) - BLOCK + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(BLOCK if n else 0):
        out *= np.uint64(FACTOR)
        out += hashes[i : i + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def segments(blocks: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, start, windows, content) of the runs of windows with the same least block hash.

    ``content`` is a hash of all the words of the run's windows.
    """
    n = len(blocks) - INSIDE + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    least, width = blocks, 1
    while width < INSIDE:
        step = min(width, INSIDE - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    counts = np.diff(np.append(starts, n))
    size = 1 << max(12, len(blocks).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(blocks * _powers(FACTOR, size)[: len(blocks)])])
    inverse = _powers(pow(FACTOR, -1, 1 << 64), size)
    content = (sums[starts + counts + INSIDE - 1] - sums[starts]) * inverse[starts] + counts.astype(np.uint64)
    return least[starts].view(np.int64), starts, counts, content.view(np.int64)


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, in one bit a number and level."""

    def __init__(self, values: np.ndarray, letters: int):
        self.levels, self.n = [], len(values)
        values = values.astype(np.uint32)
        starts = np.zeros(letters, np.int64)
        alphabet = np.arange(letters, dtype=np.uint32)
        for shift in range(max(letters - 1, 1).bit_length() - 1, -1, -1):
            bits = (values >> np.uint32(shift)) & np.uint32(1)
            packed = np.packbits(np.append(bits, np.zeros(64 - self.n % 64, np.uint32)).astype(bool), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.uint32)
            self.levels.append((shift, packed, before, self.n - int(before[-1])))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        self.starts = starts
        self.starts = self.rank(alphabet, starts)

    def rank(self, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each letter stands before each position."""
        at = at.copy()
        for shift, packed, before, zeros in self.levels:
            word = at >> 6
            mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & mask).astype(np.int64)
            at = np.where((letters >> np.uint32(shift)) & np.uint32(1), zeros + ones, at - ones)
        return at - self.starts[letters]


class FmIndex:
    """An FM-index over many short strings of letters, for patterns of up to ``LETTERS`` letters.

    ``strings`` holds the strings one after the other with letter 0, which no pattern has, behind each.
    """

    def __init__(self, strings: np.ndarray, letters: int):
        n = len(strings)
        ahead = np.concatenate([strings, np.zeros(LETTERS, strings.dtype)])
        self.suffixes = np.lexsort([ahead[i : i + n] for i in range(LETTERS - 1, -1, -1)])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(strings, minlength=letters))])
        self.matrix = WaveletMatrix(strings[self.suffixes - 1], letters)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of letters, from where to where its occurrences stand among the sorted suffixes."""
        last = patterns[:, -1]
        low, high = self.before[last], self.before[last + 1]
        for i in range(patterns.shape[1] - 2, -1, -1):
            letter = patterns[:, i].astype(np.uint32)
            low, high = (self.before[letter] + self.matrix.rank(letter, at) for at in (low, high))
        return low, high


def first_documents(rows: list[np.ndarray], docs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(row, offset, windows, document) for runs of windows with the same first document.

    Each row has the block hashes of a segment; ``docs`` says which document it is from. The first
    document of a window is the smallest that has its words anywhere in these segments.
    """
    sizes = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows)), sizes)
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    _, letters = np.unique(np.concatenate(rows), return_inverse=True)
    letters = letters.astype(np.int64) + 1

    # Blocks that follow each other without overlap make a string: ten strings a segment, by offset modulo ten.
    order = np.lexsort([offset, offset % BLOCK, row])
    string = (row * BLOCK + offset % BLOCK)[order]
    place = np.arange(len(order)) + np.concatenate([[0], np.cumsum(string[1:] != string[:-1])])
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = letters[order]
    owner = np.full(len(text), np.iinfo(np.int64).max)
    owner[place] = docs[row[order]]

    index = FmIndex(text, int(letters.max()) + 1)
    window = np.flatnonzero(offset + INSIDE <= sizes[row])
    low, high = index.search(np.stack([letters[window + BLOCK * i] for i in range(LETTERS)], axis=1))
    groups, at = np.unique(low, return_index=True)
    ends = np.stack([groups, high[at]], axis=1).ravel()
    least = np.minimum.reduceat(np.append(owner[index.suffixes], np.iinfo(np.int64).max), ends)[::2]
    first = least[np.searchsorted(groups, low)]

    starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (row[window][1:] != row[window][:-1])]))
    counts = np.diff(np.append(starts, len(window)))
    return zip(row[window][starts].tolist(), offset[window][starts].tolist(), counts.tolist(), first[starts].tolist(), strict=True)


def parts(letters: np.ndarray, least: int, block: int = 1 << 16) -> tuple[np.ndarray, ...]:
    """(key, start, windows) of the runs of windows that share their ``least`` smallest letters."""
    n, keys = len(letters) - INSIDE + 1, []
    for at in range(0, n, block):
        windows = np.lib.stride_tricks.sliding_window_view(letters[at : at + block + INSIDE - 1], INSIDE)
        smallest = np.sort(np.partition(windows, least - 1, axis=1)[:, :least], axis=1).astype(np.uint64)
        keys.append((smallest + np.uint64(1)) @ _powers(FACTOR, INSIDE + 1)[1 : least + 1])
    key = np.concatenate(keys)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[starts].view(np.int64), starts, np.diff(np.append(starts, n))


def split_crowded(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Segments (LETTER_ROWS) cut until hardly a key has more than ``limit``, and where their pieces went.

    The keys that have more are replaced by those of ``parts``, with ever more letters. Equal pieces
    become one, the first document's, so a passage that very many documents share ends as one piece.
    The second result, None if nothing was cut, has for each (key, part) of ``rows`` its pieces:
    (now_key, now_part, base), ``base`` being the window at which the piece starts.
    """
    pieces = None
    for least in (2, 4, 8, 16, INSIDE):
        crowded = saved(rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > limit).select("key"), "crowded")
        if crowded.isEmpty():
            break

        def cut(batches: Iterator[pd.DataFrame], least: int = least) -> Iterator[pd.DataFrame]:
            for rows in batches:
                out = []
                for key, part, doc, letters in rows[["key", "part", "id", "letters"]].itertuples(index=False):
                    found = np.frombuffer(letters, np.uint32)
                    for new, start, n in zip(*(x.tolist() for x in parts(found, least)), strict=True):
                        piece = found[start : start + n + INSIDE - 1].tobytes()
                        out.append((key, part, doc, start, new, xxhash.xxh3_64_intdigest(piece) - (1 << 63), piece))
                yield frame(out, PART_ROWS)

        made = saved(rows.join(crowded, "key").mapInPandas(cut, PART_ROWS), "pieces")
        once = made.groupBy(F.col("new_key").alias("key"), F.col("new_part").alias("part")).agg(F.min("id").alias("id"), F.any_value("letters").alias("letters"))
        places = rows.select("key", "part", F.col("key").alias("now_key"), F.col("part").alias("now_part"), F.lit(0).alias("base")) if pieces is None else pieces
        cuts = made.select(F.col("key").alias("now_key"), F.col("part").alias("now_part"), F.col("base").alias("more"), "new_key", "new_part")
        places = places.join(cuts, ["now_key", "now_part"], "left").select(
            "key", "part", F.coalesce("new_key", "now_key").alias("now_key"), F.coalesce("new_part", "now_part").alias("now_part"), (F.col("base") + F.coalesce("more", F.lit(0))).alias("base"))
        pieces = saved(places, "places")
        rows = saved(rows.join(crowded, "key", "left_anti").select(*once.columns).union(once), "letters")
    return rows, pieces


def repeated_passages(docs: DataFrame, shard_segments: int = 20_000) -> DataFrame:
    """(id, h, spans) of the rows of ``docs`` (id, h, text) with words to remove: an array of (start, words).

    A shard is built of whole keys with about ``shard_segments`` segments.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                found = [segments(block_hashes(t.encode("utf-8", "replace").split())) for t in part["text"]]
                counts = [len(f[0]) for f in found]
                columns = {k: np.concatenate([f[i] for f in found]) for i, k in enumerate(("anchor", "start", "n", "content"))}
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), counts), "h": np.repeat(part["h"].to_numpy(), counts), **columns})

    found = saved(docs.where("id is not null").mapInPandas(cut, "id long, h long, anchor long, start int, n int, content long"), "segments")
    shared = found.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("anchor")
    found = saved(found.join(shared, "anchor"), "shared-segments")

    # Copies of a segment are searched once, as the first document's.
    once = saved(found.groupBy("anchor", "content").agg(F.min(F.struct("id", "h", "start", "n")).alias("s")), "different-segments")
    wanted = once.select("s.id", "s.h", F.struct("anchor", "content", "s.start", "s.n").alias("wanted"))
    wanted = wanted.groupBy("id", "h").agg(F.collect_list("wanted").alias("wanted"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for doc, text, wanted in rows.itertuples(index=False):
                letters = (block_hashes(text.encode("utf-8", "replace").split()) >> np.uint64(32)).astype(np.uint32)
                ends = ((s, s["start"], s["start"] + s["n"] + INSIDE - 1) for s in wanted)
                yield frame(((s["anchor"], s["content"], doc, letters[a:b].tobytes()) for s, a, b in ends), LETTER_ROWS)

    # Of equal rows, one is enough.
    texts = docs.join(wanted, ["id", "h"]).select("id", "text", "wanted")
    rows, pieces = split_crowded(saved(texts.mapInPandas(fetch, LETTER_ROWS), "letters"), shard_segments)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def report(shard: pd.DataFrame) -> pd.DataFrame:
            hits = first_documents([np.frombuffer(x, np.uint32) for x in shard["letters"]], shard["id"].to_numpy())
            out = pd.DataFrame(hits, columns=["row", "offset", "count", "first"])
            return out.assign(**{k: shard[k].to_numpy()[out["row"]] for k in ("key", "part")})[["key", "part", "offset", "count", "first"]]

        kept = None
        for rows in batches:
            kept = rows if kept is None else pd.concat([kept, rows], ignore_index=True)
            if len(kept) >= shard_segments:  # a shard ends where a key does
                end = int(np.searchsorted(kept["key"], kept["key"].iloc[-1]))
                if end:
                    yield report(kept.iloc[:end])
                    kept = kept.iloc[end:].reset_index(drop=True)
        if kept is not None and len(kept):
            yield report(kept)

    shards = rows.repartition("key").sortWithinPartitions("key").select("key", "part", "id", "letters")
    firsts = saved(shards.mapInPandas(search, "key long, part long, offset int, count int, first long"), "first-documents")
    if pieces is not None:
        found_in = firsts.withColumnsRenamed({"key": "now_key", "part": "now_part"})
        firsts = pieces.join(found_in, ["now_key", "now_part"]).withColumn("offset", F.col("offset") + F.col("base"))
    firsts = firsts.select(F.col("key").alias("anchor"), F.col("part").alias("content"), "offset", "count", "first")
    hits = found.join(firsts, ["anchor", "content"]).where("first < id")
    span = F.struct((F.col("start") + F.col("offset")).alias("start"), (F.col("count") + WINDOW - 1).alias("words"))
    return hits.groupBy("id", "h").agg(F.collect_list(span).alias("spans"))


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """RESULT's columns for every row of ``docs``: its words, those removed, and what is kept, joined by spaces.

    Words are what ASCII white space separates. Removed is each word in a window of ``WINDOW``
    words that also starts in a document with a smaller id; windows are judged on the texts as they
    were. Null texts have no words. Rows without an id are kept whole, and windows that only rows of
    one id share stay in all of them. Other columns play no part. ``options`` are those of
    ``repeated_passages``.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    spans = repeated_passages(rows, **options)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, spans in batch.itertuples(index=False):
                words = text.encode("utf-8", "replace").split()
                n = len(words)
                if spans is not None:
                    edges = np.zeros(n + 1, np.int64)
                    for s in spans:
                        edges[s["start"]] += 1
                        edges[s["start"] + s["words"]] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                kept = b" ".join(words)
                out.append((None if pd.isna(doc) else int(doc), n, n - len(words), sha256(kept).hexdigest(), kept.decode("utf-8", "replace")))
            yield frame(out, RESULT)

    return rows.join(spans, ["id", "h"], "left").select("id", "text", "spans").mapInPandas(work, RESULT)
