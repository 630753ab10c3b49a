"""Document fingerprints from prefix polynomial hashes.

The hash of a text's first n characters, for every n, is a modular prefix array. The difference of
two entries is the hash of the span between them, so any two spans can be compared in constant
time, and the longest common extension of two positions is found by binary search. A fingerprint
keeps the hashes of a few dozen prefixes and suffixes, of lengths that grow geometrically, and so
tells how much of their beginnings and ends two texts share without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import frame, text_or_empty

#: Two primes below 2**31, so that products fit in 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
#: Hex digits of a number in a fingerprint, and the shortest prefix whose hash it keeps.
DIGITS = 8
SHORTEST = 1


@cache
def _powers(base: int, prime: int, size: int) -> np.ndarray:
    out, done = np.ones(size, np.uint64), 1
    while done < size:
        more = min(done, size - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, prime)) % np.uint64(prime)
        done += more
    return out


def powers(k: int, n: int, inverse: bool = False) -> np.ndarray:
    """At least the first n powers of base k, or of its modular inverse."""
    base = pow(BASES[k], -1, PRIMES[k]) if inverse else BASES[k]
    return _powers(base, PRIMES[k], 1 << max(12, n.bit_length()))


class Prefixes:
    """The prefix arrays of a text: entry n sums the first n characters, each times its power of the base."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n, self.sums = len(codes), []
        for k, prime in enumerate(PRIMES):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(codes * powers(k, self.n)[: self.n] % np.uint64(prime), out=sums[1:])
            self.sums.append(sums)

    def spans(self, k: int, starts, ends) -> np.ndarray:
        """The hashes, by base k, of the characters from each start to its end, wherever they stand."""
        prime = np.uint64(PRIMES[k])
        return (self.sums[k][ends] - self.sums[k][starts]) % prime * powers(k, self.n, inverse=True)[starts] % prime

    def span(self, start: int, end: int) -> tuple[int, ...]:
        return tuple(int(self.spans(k, start, end)) for k in range(len(PRIMES)))


def common_extension(a: Prefixes, i: int, b: Prefixes, j: int) -> int:
    """How many characters from position i of one text and from position j of the other agree."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a.span(i, i + middle) == b.span(j, j + middle) else (low, middle - 1)
    return low


@cache
def kept_lengths(steps: int) -> np.ndarray:
    """The prefix lengths of which fingerprints keep a hash, ``steps`` to each doubling."""
    return np.unique((SHORTEST * 2 ** (np.arange(40 * steps) / steps)).astype(np.int64))


def fingerprint(text: str, steps: int = 4) -> str:
    """The text's length and hash, then the hashes of its prefixes and of its suffixes, in lower-case hex."""
    at, lengths = Prefixes(text), kept_lengths(steps)
    lengths = lengths[: np.searchsorted(lengths, at.n, "right")]
    head, tail = at.spans(0, np.zeros_like(lengths), lengths), at.spans(0, at.n - lengths, np.full_like(lengths, at.n))
    numbers = np.concatenate([[at.n >> 32, at.n & 0xFFFFFFFF, *at.span(0, at.n)], head, tail])
    return numbers.astype(">u4").tobytes().hex()


def likeness(a: str, b: str, steps: int = 4) -> float:
    """The share of the longer text that its common beginning and end with the other make up, from two fingerprints.

    1 for equal texts, also for two empty ones. Common lengths are rounded down to the kept ones.
    """
    if a == b:
        return 1.0
    lengths = [int(x[: 2 * DIGITS], 16) for x in (a, b)]
    counts = [(len(x) // DIGITS - 4) // 2 for x in (a, b)]
    shared = 0
    for side in (0, 1):
        starts = [DIGITS * (4 + side * c) for c in counts]
        low, high = 0, min(counts)
        while low < high:
            middle = (low + high + 1) // 2
            x, y = (s[at + DIGITS * (middle - 1) :][:DIGITS] for s, at in zip((a, b), starts, strict=True))
            low, high = (middle, high) if x == y else (low, middle - 1)
        shared += int(kept_lengths(steps)[low - 1]) if low else 0
    return min(shared, *lengths) / max(lengths)


def in_order(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, slice, again): rows by ascending id, each slice followed by the first row of the next one.

    A slice is a range of ids and lies in one partition; there are about as many as the session has
    shuffle partitions. The last slice is followed by the first. The row that belongs to the next
    slice is marked ``again``. Rows without an id come last; rows of equal id are ordered by a hash
    of their texts.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    rows = rows.withColumn("key", F.col("id").cast("double"))
    cuts = rows.approxQuantile("key", [i / slices for i in range(1, slices)], 0.1 / slices)
    bucketizer = Bucketizer(splits=[-np.inf, *(sorted({*cuts}) or [0.0]), np.inf], inputCol="key", outputCol="slice", handleInvalid="keep")
    rows = bucketizer.transform(rows).select("id", "text", F.coalesce(F.col("slice").cast("int"), F.lit(slices)).alias("slice"), F.xxhash64("text").alias("h"))

    place = F.struct(F.col("id").isNull().alias("last"), "id", "h")
    firsts = [(r.slice, r.first.id, r.first.h) for r in rows.groupBy("slice").agg(F.min(place).alias("first")).orderBy("slice").collect()]
    # At most one row a slice: which row also goes to which other slice.
    before = [(firsts[i - 1][0], *first) for i, first in enumerate(firsts)]
    before = F.broadcast(spark.createDataFrame(before, "before int, slice int, first_id long, first_h long"))
    again = rows.join(before, "slice").where(F.col("id").eqNullSafe(F.col("first_id")) & (F.col("h") == F.col("first_h")))
    again = again.select("id", "text", F.col("before").alias("slice"), "h", F.lit(True).alias("again"))
    both = rows.withColumn("again", F.lit(False)).union(again)
    return both.repartition(slices, "slice").sortWithinPartitions("slice", "again", F.asc_nulls_last("id"), "h").select("id", "text", "slice", "again")


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def edit_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", replaced: int = 4) -> DataFrame:
    """How far fingerprints tell an edited text from another one: RESULT's columns for every row of ``docs``.

    The edit replaces the last ``1/replaced`` of a text's characters by as many from the start of
    the next text in ascending order of id (of all, if it has fewer); the last text is followed by
    the first. ``near_edited`` and ``near_next`` are the likeness of the text's fingerprint to the
    edited and to the next text's. Null texts count as empty. Rows without an id come last; repeated
    ids are all kept. A table of one row has itself as next. Other columns play no part.
    """

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for rows in batches:
            out = []
            for doc, text, part, again in rows.itertuples(index=False):
                now = (doc, text, part, again, fingerprint(text))
                if last and last[2] == part and not last[3]:
                    was = last[1]
                    moved = len(was) // replaced
                    edited = was[: len(was) - moved] + text[:moved]
                    other = fingerprint(edited)
                    digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
                    out.append((None if pd.isna(last[0]) else int(last[0]), len(was), digest, last[4], other, likeness(last[4], other), likeness(last[4], now[4])))
                last = now
            yield frame(out, RESULT)

    return in_order(docs, id_col, text_col).mapInPandas(work, RESULT)
