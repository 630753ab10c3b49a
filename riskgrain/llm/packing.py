"""Packing of tokenised documents into fixed-length training sequences.

Each task packs the documents of its own split as they come, with a fixed number of open windows,
so memory does not depend on the size of the input and no text is shuffled. What is left open at
the end of the tasks is merged afterwards; only one row per open window moves for that.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import frame, saved, text_or_empty

_ID_BYTES = 4


class Recent(dict):
    """What ``make`` gives for a key, kept for the keys used of late: ``limit`` to twice as many."""

    def __init__(self, make: Callable[[str], bytes], limit: int):
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key: str) -> bytes:
        if (out := self.older.get(key)) is None:
            out = self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = out
        return out


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write printable Latin-1 bytes as they are and number the others from 256."""
    same = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in same)}


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit integers, put together from those of their words.

    For the lower-casing byte-level tokenizer whose split pattern is ``SPLIT``. Words repeat, and
    looking one up takes a small part of the time of encoding it. ``SPLIT`` is written out for the
    letters before U+0130, where lower case and normal form keep each letter apart; a text with
    others, or with a special token, goes through the tokenizer by its white-space words.
    """

    LETTER = "a-zª\u00b5ºß-öø-\u012f"
    DIGIT = "0-9²³¹¼-¾"
    SPACE = "\t-\r \u0085\u00a0"
    SPLIT = re.compile(f"[{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d|[{DIGIT}]|[^{SPACE}{LETTER}{DIGIT}]+")
    OTHER = re.compile("[^\x00-\u012f]|<\\|")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.parts = Recent(self._part, 600_000)
        self.words = Recent(self._word, 100_000)

    def _part(self, part: str) -> bytes:
        tokens = self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _word(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        if self.OTHER.search(text):
            return b"".join(map(self.words.__getitem__, re.split("[\t-\r ]+", text)))
        return b"".join(map(self.parts.__getitem__, self.SPLIT.findall(text.lower())))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One encoder for all tasks that a Python worker runs, so that they share known words."""
    return WordIds(tokenizer_file)


class OpenWindows:
    """At most ``limit`` windows that still have room, kept in order of what they hold."""

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.open: list[tuple[int, int]] = []  # (tokens held, window id), ascending

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece: the fullest window with room for it, or else a new one.

        If that makes too many, the fullest window is given up; the rest of it stays padding.
        """
        at = bisect_left(self.open, (self.size - length + 1, -1)) - 1
        held, window = self.open.pop(at) if at >= 0 else (0, self.new_id())
        if held + length < self.size:
            insort(self.open, (held + length, window))
            if len(self.open) > self.limit:
                self.open.pop()
        return window, held


def pack_documents(docs: Iterable[tuple[int | None, bytes]], windows: OpenWindows) -> Iterator[tuple]:
    """(id, start, length, crc32, document's tokens, window, offset) of every piece, in order."""
    for doc, ids in docs:
        total = len(ids) // _ID_BYTES
        for start in range(0, total, windows.size):
            piece = ids[start * _ID_BYTES : (start + windows.size) * _ID_BYTES]
            length = len(piece) // _ID_BYTES
            yield (doc, start, length, zlib.crc32(piece), total, *windows.place(length))


PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096, id_col: str = "doc_id", text_col: str = "text",
         open_windows: int = 256, merge_group: int = 100_000) -> DataFrame:
    """Where each piece of each document goes: PIECE's columns, a row per piece.

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    Documents longer than ``size`` are cut into full windows and a rest; other documents stay
    whole. Within a sequence the pieces follow each other from offset 0 without gaps, and no
    sequence holds more than ``size`` ids. Repeated rows and rows without an id are packed like any
    other. Other columns of ``docs`` play no part. Each task keeps ``open_windows`` windows open;
    what is still open at its end is merged with others, up to ``merge_group`` of them in a task.
    """
    end = end_id.to_bytes(_ID_BYTES, "little")

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer_file)
        windows = OpenWindows(size, open_windows, TaskContext.get().partitionId() << 36)
        for rows in batches:
            ids = (None if pd.isna(i) else int(i) for i in rows["id"])
            texts = (words.encode(t) + end for t in rows["text"])
            yield frame(pack_documents(zip(ids, texts, strict=True), windows), PIECE)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    pieces = saved(rows.mapInPandas(work, PIECE), "pieces")

    held = pieces.groupBy("sequence_id").agg(F.sum("length").alias("held")).where(F.col("held") < size)
    held = saved(held, "windows")
    groups = held.count() // merge_group + 1

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Best fit over all windows of the group, the fullest first; those filled to the same place share a sequence."""
        windows, out = OpenWindows(size, len(rows) + 1, 0), []
        into: dict[int, int] = {}
        for was, length in rows.sort_values(["held", "sequence_id"], ascending=[False, True]).itertuples(index=False):
            window, offset = windows.place(length)
            out.append((was, into.setdefault(window, was), offset))
        return pd.DataFrame(out, columns=["was", "now", "base"])

    moves = held.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("g")).applyInPandas(merge, "was long, now long, base long")
    moves = saved(moves.where("was <> now"), "moves")
    moved = pieces.join(moves, F.col("sequence_id") == F.col("was"), "left")
    return moved.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", F.coalesce("now", "sequence_id").alias("sequence_id"),
                        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"))
