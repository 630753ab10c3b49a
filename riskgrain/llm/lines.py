"""Removal of runs of lines that other documents have as well.

A text is cut into chunks of lines. A chunk ends after a line if a hash of that line and the ones
before it is divisible by a constant, so equal runs of lines are cut alike wherever they stand, and
an insertion moves no cut beyond its own surroundings. Chunks that an earlier text has are settled
whole. What they leave, and the lines on both sides of a cut, is compared by pairs of neighbours, so
a shared run goes from its first line to its last. Hashes only find the repeated runs: before any line
goes, the bytes of all runs with the same hash are compared. Runs that say too little to be a passage, such as
blank lines, closing brackets or the head of a table, stay. All steps are Spark's own functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import NO_ID, keyed, saved, text_or_empty

#: A word of a line, for telling how much a run says.
WORD = r"[\p{L}\p{N}]+"


def chunk_ends(hashes: Column, context: int, divisor: int) -> Column:
    """The numbers, from 1, of the lines that end a chunk; ``hashes`` has one per line."""

    def end(line: Column, i: Column) -> Column:
        rolling = F.xxhash64(line, *(F.get(hashes, i - k) for k in range(1, context)))
        return F.when((F.pmod(rolling, F.lit(divisor)) == 0) | (i == F.size(hashes) - 1), i + 1)

    return F.filter(F.transform(hashes, end), lambda i: i.isNotNull())


def digest(text: Column, seed: int = 0) -> Column:
    """128 bits of the SHA-256 of ``seed`` and a text, in hexadecimal."""
    return F.substring(F.sha2(F.concat(F.lit(str(seed)), text), 256), 1, 32)


def run(start: Column, n: Column, seed: int) -> Column:
    """The run of ``n`` lines from ``start``, with a digest of all of them."""
    return F.struct(start.alias("start"), n.alias("n"), F.unhex(digest(F.array_join(F.slice("digests", start, n), ""), seed)).alias("run"))


def copies(runs: DataFrame) -> DataFrame:
    """(_id, _h, start, n, run, again) of the runs that stand more than once, those that overlap the first one left out.

    ``again`` is false for the first of equal runs, and true for those after it, in a later text or in the same one.
    """
    place = F.struct("_id", "_h", "start")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1").select("run", "first")
    overlap = (F.col("first._id") == F.col("_id")) & (F.col("first._h") == F.col("_h")) & (F.col("start") < F.col("first.start") + F.col("n"))
    again = place > F.col("first")
    return runs.join(first, "run").where(~again | ~overlap).select("_id", "_h", "start", "n", "run", again.alias("again"))


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, context: int, divisor: int, seed: int) -> DataFrame:
    """(_id, _h, dropped, runs) for the texts with repeated runs: the numbers, from 1, of the lines to remove, and all
    runs that were taken for equal to others, the first ones too."""
    text = text_or_empty(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(text).alias("_h"), F.transform(F.split(text, "\n"), lambda line: digest(line, seed)).alias("digests"))
    rows = saved(rows.where(F.size("digests") > 1).select("*", chunk_ends(F.col("digests"), context, divisor).alias("ends")), "lines")

    starts = F.transform("ends", lambda e, i: F.struct((F.coalesce(F.get("ends", i - 1), F.lit(0)) + 1).alias("start"), e.alias("end")))
    chunks = F.transform(F.filter(starts, lambda c: c["end"] > c["start"]), lambda c: run(c["start"], c["end"] - c["start"] + 1, seed))
    whole = saved(copies(saved(rows.select("_id", "_h", F.explode(chunks).alias("c")).select("_id", "_h", "c.*"), "chunks")), "repeated-chunks")

    # The first place of a pair is never inside a repeated chunk, so the pairs in there need no second look.
    inside = whole.where("again").groupBy("_id", "_h").agg(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("n") - 2))).alias("inside"))
    left = F.array_except(F.sequence(F.lit(1), F.size("digests") - 1), F.coalesce("inside", F.array().cast("array<int>")))
    pairs = rows.join(inside, ["_id", "_h"], "left").select("_id", "_h", F.explode(F.transform(left, lambda i: run(i, F.lit(2), seed))).alias("p"))
    pairs = copies(saved(pairs.select("_id", "_h", "p.*"), "pairs"))
    lines = F.sequence("start", F.col("start") + F.col("n") - 1)
    found = F.collect_set(F.struct("run", "start", "n")).alias("runs")
    return whole.union(pairs).groupBy("_id", "_h").agg(F.flatten(F.collect_set(F.when(F.col("again"), lines))).alias("dropped"), found)


def equal_in_bytes(marked: DataFrame, text: Column) -> bool:
    """Whether all ``runs`` with the same digest hold the same bytes."""

    def content(r: Column) -> Column:
        return F.struct(r["run"].alias("run"), F.array_join(F.slice("lines", r["start"], r["n"]), "\n").cast("binary").alias("bytes"))

    found = marked.where("runs is not null").select(F.split(text, "\n").alias("lines"), "runs")
    found = found.select(F.explode(F.transform("runs", content)).alias("r")).select("r.*").distinct()
    return found.groupBy("run").count().where("count > 1").isEmpty()


def passages(lines: Column, dropped: Column, least_words: int) -> Column:
    """The numbers of those ``dropped`` lines whose run of neighbours has ``least_words`` words or more in all."""
    numbers = F.array_sort(F.array_distinct(dropped))
    first = F.array_except(numbers, F.transform(numbers, lambda i: i + 1))
    last = F.array_except(numbers, F.transform(numbers, lambda i: i - 1))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    said = F.filter(runs, lambda r: F.regexp_count(F.array_join(F.slice(lines, r["a"], r["b"] - r["a"] + 1), " "), F.lit(WORD)) >= least_words)
    return F.flatten(F.transform(said, lambda r: F.sequence(r["a"], r["b"])))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", context: int = 2, divisor: int = 3, least_words: int = 10) -> DataFrame:
    """``docs`` with repeated runs of two or more lines gone from the texts, and how many lines that were.

    Every row stays, with all its columns and a last one, ``lines_removed``, which takes the place of
    one that has this name already. A line is repeated if it and a line next to it also stand together
    in a text with a smaller id, or earlier in the same text; texts are judged as they were. So the
    first of equal lines always stays. Runs of repeated lines go if they have ``least_words`` words
    or more; shorter ones belong to the form of a text. Chunks have ``divisor`` lines on average and
    are cut by ``context`` lines each, which changes the work but not the result. Texts without such
    runs are unchanged; null texts stay null. Rows that repeat both id and text are treated alike.
    Rows without an id come after all others.
    """
    text = F.col("row")[text_col]
    for seed in count():  # if different runs ever share a digest, all are told apart by new digests
        repeated = repeated_lines(docs, id_col, text_col, context, divisor, seed)
        marked = saved(keyed(docs, id_col, text_col).join(repeated, ["_id", "_h"], "left"), "marked", compression="zstd")
        if equal_in_bytes(marked, text):
            break
    marked = marked.withColumn("_lines", F.when(F.col("dropped").isNotNull(), F.split(text, "\n")))
    marked = marked.withColumn("_gone", passages(F.col("_lines"), F.col("dropped"), least_words))
    kept = F.array_except(F.sequence(F.lit(1), F.size("_lines")), "_gone")
    rest = F.array_join(F.transform(kept, lambda i: F.get("_lines", i - 1)), "\n")
    gone = F.size("_gone") > 0
    text = F.when(gone, rest).otherwise(text)
    removed = F.when(gone, F.size("_gone")).otherwise(0)
    return marked.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "lines_removed"), removed.alias("lines_removed"))
