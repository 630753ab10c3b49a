"""Ranked search of all documents for each of a set of items, by terms they share.

The terms of the items are shared out among owners, the rarest terms to the first. Items travel in
bundles, one copy for each block of documents, and carry what each document has scored so far from
owner to owner. An owner adds what its terms give. Documents that can no longer come among the best
of their block are left behind: what the terms still to come can add is known, so none that belongs
in the result is lost. Few documents are carried on, as common terms, which are in most documents,
come last and weigh little.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskgrain.llm import sieve
from riskgrain.llm.storage import NO_ID, frame, saved, text_or_empty

#: What parts terms: all of ASCII but letters and digits. A-Z are lower-cased.
TO_TERMS = bytes(range(128)).lower().translate(bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))) + bytes(range(128, 256))
#: A sieve of this many bits, by CRC-32, tells which terms items may have. Its size doesn't grow with them.
SIEVE_BITS = 1 << 23
#: Terms in at most this share of the documents belong to the first, second ... owner; the last has the rest.
OWNED = (0.01, 0.1)
#: No term adds more than this times its weight.
MOST = 1_000_000

POSTINGS = "block long, docs binary, lengths binary, term string, places binary, times binary"
BUNDLE = "block long, bundle long, docs binary, lengths binary, item_at binary, doc_at binary, scores binary"
FOUND = "bundle long, at int, doc_id long, score long"


def terms(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TO_TERMS).split()


class Block:
    """Postings of the wanted terms of some documents."""

    def __init__(self, number: int, wanted: bytes):
        self.number, self.wanted, self.size = number, wanted, 0
        self.docs, self.words = [], []
        self.numbers: dict[bytes, int] = defaultdict(lambda: len(self.numbers))

    def add(self, doc: int, text: str) -> None:
        found = terms(text)
        self.docs.append(doc)
        self.words.append(np.fromiter(map(self.numbers.__getitem__, found), np.int32, len(found)))
        self.size += len(text)

    def rows(self) -> Iterator[tuple]:
        """POSTINGS' rows: one with the documents' ids and numbers of terms, then one for each wanted term.

        ``places`` says in which of the documents a term is, ``times`` how often.
        """
        lengths = np.array([len(w) for w in self.words])
        yield self.number, np.array(self.docs, np.int64).tobytes(), lengths.tobytes(), None, None, None
        names = list(self.numbers)
        keep = sieve.holds(self.wanted, np.fromiter(map(zlib.crc32, names), np.uint32, len(names)))
        word, place = np.concatenate(self.words), np.repeat(np.arange(len(lengths)), lengths)
        some = keep[word]
        pairs, times = np.unique(word[some].astype(np.int64) * len(lengths) + place[some], return_counts=True)
        word, place = np.divmod(pairs, len(lengths))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        for a, b in zip(starts, np.append(starts[1:], len(word)), strict=len(starts) > 0):
            yield self.number, None, None, names[word[a]].decode("utf-8", "replace"), place[a:b].astype(np.int32).tobytes(), times[a:b].astype(np.int32).tobytes()


def index_blocks(docs: DataFrame, wanted: Broadcast, block_docs: int, block_chars: int) -> DataFrame:
    """The postings of ``docs`` (id, text), made by each task for blocks of the documents it reads."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = Block(TaskContext.get().partitionId() << 36, wanted.value)
        for rows in batches:
            for doc, text in rows.itertuples(index=False):
                block.add(doc, text)
                if len(block.docs) >= block_docs or block.size >= block_chars:
                    yield frame(block.rows(), POSTINGS)
                    block = Block(block.number + 1, wanted.value)
        if block.docs:
            yield frame(block.rows(), POSTINGS)

    return docs.mapInPandas(work, POSTINGS)


def _array(data: bytes | None, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(data or b"", kind)


def visit(bundle: tuple, owned: pd.DataFrame, norms: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """What a bundle carries on from an owner: (item's place in the bundle, document's place in the block, score), by item.

    ``owned`` has a row for each of the owner's terms that are in the block: places, times, weight,
    and for each item that has it ``uses``: the item's place, how often, and what later owners can still add.
    """
    item_at, doc_at, scores = bundle
    uses = defaultdict(list)
    for term in owned.itertuples(index=False):
        places, times = _array(term.places, np.int32), _array(term.times, np.int32).astype(np.int64)
        gives = term.weight * ((1_000_000_000 * times) // (1000 * times + 8 * norms[places]))
        for use in term.uses:
            uses[use["at"]].append((use["rest"], places, use["times"] * gives))
    stays = ~np.isin(item_at, list(uses))
    out = [(item_at[stays], doc_at[stays], scores[stays])]
    for at, found in uses.items():
        total = np.zeros(len(norms), np.int64)
        a, b = np.searchsorted(item_at, [at, at + 1])
        total[doc_at[a:b]] = scores[a:b]
        for _, places, gives in found:
            total[places] += gives
        least = np.partition(total, -top)[-top] if len(total) > top else 0
        docs = np.flatnonzero((total > 0) & (total + found[0][0] >= least))
        out.append((np.full(len(docs), at, np.int32), docs.astype(np.int32), total[docs]))
    item_at, doc_at, scores = (np.concatenate(x) for x in zip(*out, strict=True))
    order = np.argsort(item_at, kind="stable")
    return item_at[order], doc_at[order], scores[order]


def search(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
           bundle_items: int = 1000, block_docs: int = 4096, block_chars: int = 1 << 25) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents with the highest scores above 0 for each item.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII. If N documents have
    terms, L in all, a term that is in df documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))).
    In a document with n terms, m = 25 + 75 n N div L, and each occurrence in the item of a term
    that the document has tf times adds w (10^9 tf div (1000 tf + 8 m)). Equal scores go by ascending
    id, those without an id last. Null and empty texts have no terms: such documents are never found,
    such items find nothing. Repeated rows of documents are found each on their own. Item rows with
    the same id, or without one, are one item with the terms of all. Other columns play no part.

    Items travel in bundles of about ``bundle_items``, documents lie in blocks of at most
    ``block_docs`` and about ``block_chars`` characters; neither changes the result.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield frame(((i, t.decode("utf-8", "replace")) for i, text in rows.itertuples(index=False) for t in terms(text)), "item long, term string")

    def numbered(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
        return rows.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), text_or_empty(text_col).alias("text"))

    asked = numbered(items, item_col, item_text_col).mapInPandas(split, "item long, term string")
    asked = saved(asked.groupBy("item", "term").agg(F.count("*").alias("times")), "item-terms")
    ids = asked.select("item").distinct()
    bundles = ids.count() // bundle_items + 1
    place = (F.row_number().over(Window.partitionBy("bundle").orderBy("item")) - 1).alias("at")
    ids = saved(ids.withColumn("bundle", F.pmod(F.xxhash64("item"), F.lit(bundles))).select("item", "bundle", place), "items")

    wanted = sieve.build(asked, F.crc32(F.col("term").cast("binary")), SIEVE_BITS)
    index = saved(index_blocks(numbered(docs, id_col, text_col), wanted, block_docs, block_chars), "postings")
    heads, listed = index.where("term is null"), index.where("term is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            lengths = [_array(x) for x in rows["lengths"]]
            yield pd.DataFrame({"n": [int((x > 0).sum()) for x in lengths], "l": [int(x.sum()) for x in lengths]})

    n, words = (x or 1 for x in heads.select("lengths").mapInPandas(count, "n long, l long").agg(F.sum("n"), F.sum("l")).first())

    df = listed.groupBy("term").agg((F.sum(F.length("places")) / 4).cast("long").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2.0 * F.col("df") + 1)))
    owner = sum((F.col("df") > share * n).cast("int") for share in OWNED)
    uses = asked.join(df.select("term", weight.alias("weight"), owner.alias("owner")), "term").join(ids, "item")
    later = Window.partitionBy("item").orderBy("owner").rangeBetween(1, Window.unboundedFollowing)
    uses = uses.withColumn("rest", F.coalesce(F.sum(F.col("times") * F.col("weight") * MOST).over(later), F.lit(0)))
    uses = saved(uses.groupBy("bundle", "term", "weight", "owner").agg(F.collect_list(F.struct("at", "times", "rest")).alias("uses")), "terms")

    def add(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        row = left.iloc[0]
        norms = 25 + 75 * _array(row["lengths"]) * n // words
        carried = _array(row["item_at"], np.int32), _array(row["doc_at"], np.int32), _array(row["scores"])
        return frame([(*key, row["docs"], row["lengths"], *(x.tobytes() for x in visit(carried, right, norms, top)))], BUNDLE)

    nothing = (F.lit(None).cast("binary").alias(c) for c in ("item_at", "doc_at", "scores"))
    state = heads.select(F.col("block").alias("block"), F.explode(F.expr(f"sequence(0L, {bundles - 1}L)")).alias("bundle"), "docs", "lengths", *nothing)
    for owner in range(len(OWNED) + 1):
        owned = listed.select("block", "term", "places", "times").join(uses.where(F.col("owner") == owner), "term")
        state = state.groupBy("block", "bundle").cogroup(owned.groupBy("block", "bundle")).applyInPandas(add, BUNDLE)

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples(index=False):
                item, score = _array(row.item_at, np.int32), _array(row.scores)
                doc = _array(row.docs)[_array(row.doc_at, np.int32)]
                order = np.lexsort([doc, -score, item])
                item = item[order]
                first = order[np.arange(len(item)) - np.searchsorted(item, item) < top]
                yield pd.DataFrame({"bundle": row.bundle, "at": _array(row.item_at, np.int32)[first], "doc_id": doc[first], "score": score[first]})

    found = state.mapInPandas(best, FOUND).join(ids, ["bundle", "at"])
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    known = (F.nullif(F.col(c), F.lit(NO_ID)).alias(name) for c, name in (("item", "item_id"), ("doc_id", "doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(*known, "rank", "score").select("item_id", "rank", "doc_id", "score")
