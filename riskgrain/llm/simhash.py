"""Near-duplicate documents by SimHash: fingerprints, links within a few bits, and groups.

Fingerprints are linked by the general pigeonhole principle. The 64 bits are cut into partitions,
correlated bits together, and each partition gets a threshold of its own; if the thresholds sum to
the distance minus the number of partitions plus one, any two fingerprints within the distance
agree within the threshold of at least one partition. The cut and the thresholds are those with
the fewest estimated candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.components import components
from riskgrain.llm.storage import NO_ID, keyed, saved, text_or_empty

BITS = 64
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text, unsigned: a bit is set if over half of its shingles' hashes have it.

    A-Z count as a-z; words are what ASCII white space separates; repeats count. A text of fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    spans = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, spans, repeat(42)), np.uint64)
    n = len(hashes)
    # Eight counters of a byte share a 64-bit lane, so that at most 255 hashes may be summed at a time.
    hashes = np.concatenate([hashes, np.zeros(-n % 255, np.uint64)]).reshape(-1, 255)
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((hashes >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, h, fp) for every row: h is a hash of the text, fp has the fingerprint's 64 bits as a signed long. Null text counts as empty."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            fps = np.fromiter((fingerprint(t, shingle) for t in rows["text"]), np.uint64, len(rows))
            yield pd.DataFrame({"id": rows["id"], "h": rows["h"], "fp": fps.view(np.int64)})

    text = text_or_empty(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text).alias("h"), text.alias("text"))
    return rows.mapInPandas(work, "id long, h long, fp long").withColumn("id", F.nullif("id", F.lit(NO_ID)))


def bit_groups(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, each grown from the bits most correlated with it."""
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    centred = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, BITS))
    scale = np.sqrt((centred**2).sum(axis=0))
    near = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (near[b, sorted(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (near[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _masks(group: list[int], threshold: int) -> list[int]:
    """Every change of at most ``threshold`` bits of a group, none first."""
    return [sum(1 << b for b in c) for t in range(threshold + 1) for c in combinations(group, t)]


def _cost(sample: np.ndarray, group: list[int], threshold: int, n: int) -> float:
    """Estimated rows that probing a group within a threshold makes for ``n`` fingerprints: keys and candidates."""
    if threshold < 0:
        return 0.0
    values, counts = np.unique(sample & np.uint64(sum(1 << b for b in group)), return_counts=True)
    masks, pairs = _masks(group, threshold), 0.0
    for m in masks:
        at = np.searchsorted(values, moved := values ^ np.uint64(m))
        at[at == len(values)] = 0
        pairs += float((counts * counts[at] * (values[at] == moved)).sum())
    seen = len(sample)
    uniform = len(masks) / 2.0 ** len(group)  # what a sample of distinct values cannot show
    return n * len(masks) + n * n * max((pairs - seen) / max(seen * (seen - 1), 1), uniform)


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, -1 or more each, that sum to ``total``; ``costs[i][t + 1]`` is partition i at t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for done, (cost, chosen) in best.items():
            for t, more in enumerate(row, -1):
                if done + t not in new or cost + more < new[done + t][0]:
                    new[done + t] = (cost + more, [*chosen, t])
        best = new
    return best[total]


def plan(sample: np.ndarray, n: int, distance: int) -> list[tuple[int, int, list[int]]]:
    """(mask, threshold, changes to probe) of each partition in use, for ``n`` fingerprints like those of the sample."""
    options = []
    for parts in range(1, distance + 3):
        groups = bit_groups(sample, parts)
        costs = [[_cost(sample, g, t, n) if t < 2 or len(g) <= 32 else float("inf") for t in range(-1, distance + 1)] for g in groups]
        cost, chosen = allocate(costs, distance - parts + 1)
        options.append((cost, parts, [(sum(1 << b for b in g), t, _masks(g, t)) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(options, key=lambda o: o[:2])[2]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links(fps: DataFrame, distance: int = 2, sample_size: int = 20_000, bucket: int = 64) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that join up all which differ in at most ``distance`` bits.

    ``fps`` has one column of distinct signed longs. The partitions and their thresholds are fitted
    on ``sample_size`` fingerprints; every fingerprint is probed. A partition value with up to
    ``bucket`` fingerprints gives its pairs, verified bit by bit. A more frequent one would give too
    many: there, every fingerprint is listed under each fingerprint within half the distance, where
    at most a few can meet, and those that meet are linked to the smallest of them. That loses no
    connection: any two within the distance have such a point halfway between them.
    """
    if distance % 2:  # the points halfway would also join what is one bit too far apart
        raise ValueError("distance must be even")
    fps = fps.select(F.col(fps.columns[0]).alias("fp"))
    n = fps.count()
    sample = np.array([r.fp for r in fps.orderBy(F.xxhash64("fp"), "fp").limit(sample_size).collect()], np.int64).view(np.uint64)
    parts = plan(sample, n, distance)
    key = F.explode(F.array(*(F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("value")) for i, (mask, _, _) in enumerate(parts)))).alias("key")
    keys = fps.select("fp", key).select("fp", "key.part", "key.value")
    sizes = keys.groupBy("part", "value").agg(F.count("*").alias("size"))
    indexed = saved(keys.join(sizes, ["part", "value"]), "simhash-index")

    changes = F.array(*(F.array(*(F.lit(_signed(m)) for m in masks)) for _, _, masks in parts))
    probes = indexed.where(F.col("size") <= bucket).select(F.col("fp").alias("a"), "part", F.col("value").alias("own"), F.explode(changes[F.col("part")]).alias("change"))
    probes = probes.select("a", "part", F.col("own").bitwiseXOR(F.col("change")).alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("fp"))) <= distance
    pairs = probes.join(indexed.where(F.col("size") <= bucket), ["part", "value"]).where((F.col("a") != F.col("fp")) & near)
    pairs = pairs.select(F.least("a", "fp").alias("a"), F.greatest("a", "fp").alias("b")).distinct()

    # Whoever is linked to a member of a frequent value is linked within the values around it as well.
    crowded = indexed.where(F.col("size") > bucket).select("part", "value")
    around = crowded.distinct().select("part", "value", F.explode(changes[F.col("part")]).alias("change"))
    around = around.select("part", F.col("value").bitwiseXOR(F.col("change")).alias("value")).distinct()
    members = indexed.join(around, ["part", "value"], "left_semi").select("fp").distinct()
    half = F.array(*(F.lit(_signed(m)) for m in _masks(list(range(BITS)), distance // 2)))
    met = members.select("fp", F.explode(half).alias("change")).groupBy(F.col("fp").bitwiseXOR(F.col("change"))).agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1)
    stars = met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a <> b")
    return pairs.union(stars)


def grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """(id, h, fp, first) for every row; ``first`` has the id and h of its group's first row: that of the smallest id, then h."""
    rows = saved(fingerprints(docs, id_col, text_col, shingle), "simhash")
    place = F.struct(F.col("id").isNull().alias("last"), "id", "h")
    distinct = rows.groupBy("fp").agg(F.min(place).alias("first"))
    roots = components(links(distinct.select("fp"), distance))
    named = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(saved(named.drop("first").join(least, "root").select("fp", "first"), "simhash-groups"), "fp")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the smallest id that can be
    reached over links of at most ``distance`` differing bits, which must be even. Equal texts, also
    repeated rows and texts without words, share a fingerprint and so a component. Rows without an
    id are kept and get the smallest id of their component, or null if it has none. Other columns
    of ``docs`` play no part. An empty table gives an empty result.
    """
    rows = grouped(docs, id_col, text_col, shingle, distance)
    return rows.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of ``near_duplicate_groups``, unchanged: that with the smallest id.

    Rows without an id come after all others. Where an id has several texts, a hash of the text
    decides; of rows that repeat both, any one stays.
    """
    rows = grouped(docs, id_col, text_col, shingle, distance)
    stays = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("h") == F.col("first.h"))
    rows = rows.select(F.coalesce("id", F.lit(NO_ID)).alias("_id"), F.col("h").alias("_h"), stays.alias("stays"))
    repeated = saved(rows.groupBy("_id", "_h", "stays").agg(F.count("*").alias("copies")).where("not stays or copies > 1"), "near-duplicates")
    docs = keyed(docs, id_col, text_col)
    single = docs.join(repeated, ["_id", "_h"], "left_anti")
    one = docs.join(repeated.where("stays"), ["_id", "_h"], "left_semi").dropDuplicates(["_id", "_h"])
    return single.union(one).select("row.*")
