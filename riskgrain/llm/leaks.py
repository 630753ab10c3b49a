"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are brought to a template form: lower-case words without punctuation, with placeholders for
numbers, names and units. Windows of the benchmark's templates are looked up among those of the
documents. Where enough of a question lines up, the values behind the placeholders are compared: a
question with new values has the same new value wherever it had the same old one. All steps are
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import NO_ID, keyed, saved, text_or_empty

UNITS = "mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs day days week weeks month months year years km/h mph w kw kwh v a hz khz mhz ghz kb mb gb tb usd eur gbp dollars euros pounds cents percent degrees"
_UNIT = "(?:" + "|".join(sorted(UNITS.split(), key=lambda u: (-len(u), u))) + "|[%°$€£])"
#: What stands for what, applied in this order. None of them joins or parts words, but the last leaves nothing of a lone dash.
FORMS = (
    (r"(?<=[\p{L}\p{N},;] )\p{Lu}\p{Ll}[\p{L}'’-]*", "\u0001"),
    (r"[$€£]?\d[\d.,:/]*", "\u0002"),
    (rf"(?i)(?<=\u0002 ?){_UNIT}(?![\p{{L}}\p{{N}}])", "\u0003"),
    (r"[^\p{L}\p{N}\s\u0001-\u0003]+", ""),
)
SLOT = "[\u0001-\u0003]"
AROUND = r"""^["'“”„‘’«»(\[{¿¡]+|["'“”„‘’«»)\]}.,;:!?…]+$"""


def forms(text: Column) -> Column:
    """What stands for each word of a text, with nothing for words of punctuation only and between white space."""
    for pattern, form in FORMS:
        text = F.regexp_replace(text, pattern, form)
    return F.split(F.lower(text), r"\s")


def template(text: Column) -> Column:
    """The words of a text's template form; name, number and unit are the characters 1, 2 and 3."""
    return F.array_remove(forms(text), "")


def template_words(text: Column) -> Column:
    """(word, form) for each word of ``template``: the word as it is in the text, and what stands for it."""
    both = F.zip_with(F.split(text, r"\s"), forms(text), lambda word, form: F.struct(word.alias("word"), form.alias("form")))
    return F.filter(both, lambda w: w["form"] != "")


def windows(words: Column, size: int) -> Column:
    """A hash of each ``size`` consecutive words of an array column; none if there are fewer."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def plain_words(text: Column) -> Column:
    """The lower-case words of a text without the quotes, brackets and stops around them; signs that stand alone stay."""
    return F.array_remove(F.transform(F.split(F.lower(text), r"\s"), lambda w: F.regexp_replace(w, AROUND, "")), "")


def questions(benchmark: DataFrame, item_col: str, text_col: str, size: int, literals: int) -> tuple[DataFrame, DataFrame]:
    """The benchmark's items, and their windows with at least ``literals`` words that are not placeholders."""
    text = F.trim(text_or_empty(text_col))
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), text.alias("text")).where("item is not null").distinct()
    items = items.select("item", template_words(F.col("text")).alias("item_words"), template(F.col("text")).alias("item_template"), F.xxhash64("text").alias("variant"), plain_words(F.col("text")).alias("plain"))
    cut = items.select("item", "variant", "item_template", F.posexplode(windows(F.col("item_template"), size)).alias("at", "window"))
    plain = F.size(F.filter(F.slice("item_template", F.col("at") + 1, size), lambda w: ~w.rlike(SLOT)))
    found = saved(cut.where(plain >= literals).select("item", "variant", "at", "window"), "questions")
    return items, found


def short_leaks(rows: DataFrame, items: DataFrame, asked: DataFrame) -> DataFrame:
    """(_id, _h, item) for the items that have none of the windows ``asked`` for and stand in a text word for word."""
    short = items.join(asked.select("item", "variant").distinct(), ["item", "variant"], "left_anti").where(F.size("plain") > 0)
    short = saved(short.select("item", F.size("plain").alias("n"), F.xxhash64("plain").alias("window")), "short-questions")
    sizes = [r.n for r in short.select("n").distinct().collect()]
    if not sizes:
        return items.where("false").select(F.col("item").alias("_id"), F.col("item").alias("_h"), "item")
    words = rows.select("_id", "_h", plain_words(F.col("_text")).alias("words"))
    own = F.array(*(F.struct(F.lit(n).alias("n"), F.array_distinct(windows(F.col("words"), n)).alias("windows")) for n in sizes))
    cut = words.select("_id", "_h", F.inline(own)).select("_id", "_h", "n", F.explode("windows").alias("window"))
    return cut.join(short, ["n", "window"]).select("_id", "_h", "item")


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
          size: int = 8, literals: int = 5, share: float = 0.5, broadcast_rows: int = 1_000_000) -> DataFrame:
    """(_id, _h, item) for every document and benchmark item that it holds.

    An item is held if ``share`` of its windows of ``size`` words stand in the document at the same
    distance from each other, and the values of its slots there are consistent. Items with fewer
    words than a window, or with too few words that are not placeholders, are held if they stand in
    the document word for word. The benchmark's windows are sent to all tasks if there are at most ``broadcast_rows`` of them, about
    50 bytes each; otherwise both sides are shuffled.
    """
    text = text_or_empty(text_col)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(text).alias("_h"), text.alias("_text"))
    items, asked = questions(benchmark, item_col, item_text_col, size, literals)
    short = short_leaks(rows, items, asked)
    wanted = asked.groupBy("item", "variant").agg(F.count("*").alias("windows"))
    asked = F.broadcast(asked) if asked.count() <= broadcast_rows else asked

    words = rows.select("_id", "_h", template(F.col("_text")).alias("words"))
    cut = words.select("_id", "_h", F.posexplode(windows(F.col("words"), size)).alias("place", "window"))
    hits = cut.join(asked, "window").groupBy("_id", "_h", "item", "variant", (F.col("place") - F.col("at")).alias("shift")).agg(F.count("*").alias("hits"))
    held = saved(hits.join(wanted, ["item", "variant"]).where(F.col("hits") >= share * F.col("windows")).drop("hits", "windows"), "aligned")

    slotted = items.where(F.exists("item_template", lambda w: w.rlike(SLOT)))
    sure = held.join(slotted, ["item", "variant"], "left_anti").select("_id", "_h", "item")
    there = rows.join(held.join(slotted, ["item", "variant"]), ["_id", "_h"])
    there = there.select("_id", "_h", "item", "shift", "item_words", template_words(F.col("_text")).alias("own"))

    def value(w: Column) -> Column:
        return F.regexp_replace(F.lower(w), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")

    def slot(asked: Column, own: Column) -> Column:
        same = asked["form"].rlike(SLOT) & (own["form"] == asked["form"])
        return F.when(same, F.struct(value(asked["word"]).alias("old"), value(own["word"]).alias("new")))

    # The two lists side by side; the shift is negative if the document lacks the item's first words.
    asked_from, own_from = (F.slice(c, F.greatest(F.lit(1), 1 + by), F.size("item_words")) for c, by in (("item_words", -F.col("shift")), ("own", F.col("shift"))))
    slots = F.filter(F.zip_with(asked_from, own_from, slot), lambda p: p.isNotNull())
    pairs = there.select("_id", "_h", "item", F.array_distinct(slots).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct("pairs.old"))
    return sure.union(pairs.where(consistent).select("_id", "_h", "item")).union(short).distinct()


def leak_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, contaminated, items) for every row of ``docs``; ``items`` are the benchmark items it holds, ascending.

    Null and empty texts hold none, and an empty benchmark is in no document. Repeated rows are
    treated alike; rows without an id are judged like others. Other columns play no part.
    """
    found = saved(leaks(docs, benchmark, id_col, text_col, **options).groupBy("_id", "_h").agg(F.array_sort(F.collect_set("item")).alias("items")), "leaks")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("_id"), F.xxhash64(text_or_empty(text_col)).alias("_h"))
    return rows.join(found, ["_id", "_h"], "left").select("doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged; see ``leak_report``."""
    found = saved(leaks(docs, benchmark, id_col, text_col, **options).select("_id", "_h").distinct(), "leaks")
    return keyed(docs, id_col, text_col).join(found, ["_id", "_h"], "left_anti").select("row.*")
