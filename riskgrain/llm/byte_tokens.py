"""Byte-level BPE: texts to token ids and back.

Texts are cut into slices, and the bytes of each slice merged pair by pair. Where slices begin is
found for all characters of many texts at once: each character is a function from the state before
it to the state after it, functions are composed by table, and a prefix scan over them gives the
state everywhere. The slices are those of this pattern, tried from left to right:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.packing import Recent
from riskgrain.llm.storage import text_or_empty

RANKS = "byte_bpe_multi_50k.tiktoken"

#: Classes of characters. A BLANK or WHITE is the last of its run of white space, with text behind it;
#: other white space is a GAP. TAIL1 and TAIL2 are apostrophes before an ending of one or two letters.
LETTER, NUMBER, OTHER, BLANK, WHITE, GAP, TAIL1, TAIL2 = range(8)
CLASSES = 8
#: States between characters: nothing that could go on, an open slice of a kind, or letters of an ending still to come.
CLOSED, LETTERS, NUMBERS, OTHERS, GLUE, GAPS, ONE_LEFT, TWO_LEFT = range(8)
#: By class: the state that follows, and the states in which the slice goes on.
STEPS = {
    LETTER: (LETTERS, (LETTERS, GLUE)),
    NUMBER: (NUMBERS, (NUMBERS, GLUE)),
    OTHER: (OTHERS, (OTHERS, GLUE)),
    BLANK: (GLUE, ()),
    WHITE: (CLOSED, ()),
    GAP: (GAPS, (GAPS,)),
    TAIL1: (ONE_LEFT, ()),
    TAIL2: (TWO_LEFT, ()),
}
SHORT_TAILS, LONG_TAILS = "stmd", ("re", "ve", "ll")


def step(state: int, kind: int) -> tuple[int, bool]:
    """(state after a character, whether a slice begins with it)."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
    if kind in (TAIL1, TAIL2) and state in (OTHERS, GLUE):  # the apostrophe is one of a run of signs
        return OTHERS, False
    after, goes_on = STEPS[kind]
    return after, state not in goes_on


@cache
def transitions() -> tuple[np.ndarray, ...]:
    """(composition of two functions by number, state each leads to from CLOSED, whether a slice begins by state and class, numbers of the first functions).

    The first functions are those of the classes, then those of the classes at the start of a text,
    which forget the state before; the rest are what these compose to.
    """
    functions = [tuple(step(s, k)[0] for s in range(8)) for k in range(CLASSES)]
    functions += [(f[CLOSED],) * 8 for f in functions]
    known: dict[tuple, int] = {}
    for f in functions:
        known.setdefault(f, len(known))
    number = [known[f] for f in functions]
    todo = list(known)
    for f in todo:  # grows while it is read
        for g in functions:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    cuts = np.array([[step(s, k)[1] for k in range(CLASSES)] for s in range(8)])
    return compose, np.array([f[CLOSED] for f in known], np.uint8), cuts, np.array(number, np.uint16)


def scan(functions: np.ndarray, compose: np.ndarray, width: int = 32) -> np.ndarray:
    """For each place, the composition of all functions up to it.

    Runs of ``width`` are composed side by side, then the runs' totals are scanned in the same way.
    """
    n = len(functions)
    size = len(compose)
    flat = compose.ravel()
    if n <= width:
        out = functions.copy()
        for i in range(1, n):
            out[i] = compose[out[i - 1], out[i]]
        return out
    runs = -(-n // width)
    grid = np.zeros((runs, width), np.uint16)
    grid.ravel()[:n] = functions
    grid = np.ascontiguousarray(grid.T)
    for i in range(1, width):
        grid[i] = flat[grid[i - 1].astype(np.intp) * size + grid[i]]
    before = scan(grid[-1, :-1], compose, width).astype(np.intp) * size
    grid[:, 1:] = flat[before + grid[:, 1:]]
    return grid.T.ravel()[:n]


@cache
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, WHITE, BLANK or OTHER for every code point.

    The classes are asked of the tokenizer library, whose Unicode version can differ from Python's.
    """
    import tiktoken

    single = {bytes([b]): b for b in range(256)}
    points = np.arange(0x110000, dtype="<u4")
    text = points[(points < 0xD800) | (points > 0xDFFF)].tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        found = tiktoken.Encoding("kinds", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        kinds[np.frombuffer(bytes(found).decode().encode("utf-32-le"), "<u4")] = kind
    kinds[ord(" ")] = BLANK
    return kinds


def slice_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where slices begin in the code points of many texts; ``texts`` says where each text that isn't empty begins."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kinds = character_kinds()[points]
    ends = np.append(texts[1:], n)
    white = (kinds == BLANK) | (kinds == WHITE)
    ahead = np.append(white[1:], True)
    ahead[ends - 1] = True
    kinds[white & ahead] = GAP
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        left = ends[np.searchsorted(texts, quotes, "right") - 1] - quotes - 1
        padded = np.append(points, np.zeros(2, points.dtype))
        first, second = padded[quotes + 1], padded[quotes + 2]
        kinds[quotes[(left >= 1) & np.isin(first, [ord(c) for c in SHORT_TAILS])]] = TAIL1
        for a, b in LONG_TAILS:
            kinds[quotes[(left >= 2) & (first == ord(a)) & (second == ord(b))]] = TAIL2
    compose, states, cuts, number = transitions()
    at_start = np.zeros(n, np.uint8)
    at_start[texts] = CLASSES
    after = states[scan(number[kinds + at_start], compose)]
    begins = cuts[np.append(np.uint8(CLOSED), after[:-1]), kinds]
    begins[texts] = True
    return np.flatnonzero(begins)


class ByteBpe:
    """Encoder and decoder for a file of ranks: a line per token, its bytes in base64 and its id."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.known = Recent(self.merged, 200_000)

    def merged(self, piece: bytes) -> bytes:
        """The ids of a slice: the adjacent pair of least rank is merged, the leftmost of equals, while there is one."""
        ranks = self.ranks
        if (rank := ranks.get(piece)) is not None:
            return array("i", [rank]).tobytes()
        n = len(piece)
        after = [*range(1, n + 1), n]  # where the part that begins here ends; 0 once it is merged into another
        before = [*range(-1, n)]
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not middle or middle == n or after[middle] != end:
                continue
            after[i], after[middle], before[end] = end, 0, i
            if end < n and (rank := ranks.get(piece[i : after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
            if (h := before[i]) >= 0 and (rank := ranks.get(piece[h:end])) is not None:
                heapq.heappush(heap, (rank, h, end))
        ids, i = array("i"), 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids.tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, the byte of its text at which each token ends, how many tokens precede each text and the end)."""
        joined = "".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        sizes = np.array([len(t) for t in texts], np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        starts = slice_starts(points, bounds[:-1][sizes > 0])
        wide = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF), dtype=np.int64))
        data, at = joined.encode(), wide[np.append(starts, len(points))].tolist()
        ids = np.frombuffer(b"".join([self.known[data[a:b]] for a, b in zip(at, at[1:], strict=False)]), np.int32)
        ends = np.cumsum(self.lengths[ids])
        counts = np.searchsorted(ends, wide[bounds], "right")
        return ids, ends - np.repeat(wide[bounds[:-1]], np.diff(counts)), counts

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a run of tokens, copied from the vocabulary all at once."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.letters[np.repeat(self.places[ids] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@cache
def codec(ranks_file: str) -> ByteBpe:
    """One codec for all tasks that a Python worker runs, so that they share known slices."""
    return ByteBpe(ranks_file)


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def _groups(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Runs of neighbours whose sizes add up to about ``limit``."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", chars: int = 1 << 19) -> DataFrame:
    """(doc_id long, ids array<int>, ends array<int>) for every row of ``docs``.

    ``ends`` holds the byte of the text at which each token ends, so that a run of tokens can be
    found in the text. Nothing in a text is taken for a special token. Null and empty texts have no
    tokens. Rows without an id and repeated rows are encoded like others; other columns play no
    part. Texts are worked on ``chars`` characters at a time, longer ones alone.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in _groups([len(t) for t in texts], chars):
                ids, ends, counts = bpe.encode(texts[a:b])
                arrays = [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(v, pa.int32())) for v in (ids, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *arrays], ["doc_id", "ids", "ends"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(work, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded`` in place of its ids: the bytes that they stand for.

    A null array stays null. The bytes of a run of tokens need not be whole characters.
    """
    if "decoded" in encoded.columns:
        raise ValueError("the rows already have a column named decoded")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks_file)
        for batch in batches:
            at = batch.schema.get_field_index(ids_col)
            texts = [None if ids.values is None else bpe.decode(ids.values.to_numpy(zero_copy_only=False)) for ids in batch.column(at)]
            yield batch.remove_column(at).append_column("decoded", pa.array(texts, pa.binary()))

    schema = encoded.drop(ids_col).schema.add("decoded", "binary")
    return encoded.mapInArrow(work, schema)


def token_report(docs: DataFrame, ranks_file: str, **columns) -> DataFrame:
    """How many tokens each text has, a digest of their ids joined by commas, and one of the text decoded from them.

    Odd rows are treated as ``encode`` says.
    """
    ids_digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    encoded = encode(docs, ranks_file, **columns).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest.alias("ids_sha256"), "ids")
    return decode(encoded, ranks_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
