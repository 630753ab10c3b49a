"""Tool calls of chats and their results: linked, checked, put in order and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator
from math import isfinite

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgrain.llm.storage import new_folder, saved
from riskgrain.operators.ranking import with_row_number

CALL = ["chat", "call_id", "turn", "tool", "arguments", "after"]
RESULT = ["chat", "call_id", "turn", "content"]

_TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, int | float) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, int | float) and not isinstance(v, bool) and isfinite(v) and v == int(v),
}


def canonical(value) -> str:
    """JSON with sorted keys and no white space; raises ValueError for numbers that JSON lacks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


#: Keywords that ``faults`` checks, and those that set no condition.
CHECKED = frozenset("type enum const minimum maximum minLength maxLength minItems maxItems required properties additionalProperties items".split())
SILENT = frozenset("title description default examples deprecated readOnly writeOnly format $schema $id $comment".split())


class UnfitSchema(ValueError):
    """A schema that cannot be checked."""


def faults(schema: dict | bool, value, at: str = "$") -> Iterator[str]:
    """Where a value breaks a JSON schema; raises UnfitSchema for one with keywords or types other than those in CHECKED and _TYPES."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{at}: not allowed",)
        return
    if not isinstance(schema, dict):
        raise UnfitSchema("schema is neither an object nor a truth value")
    if unknown := sorted(schema.keys() - CHECKED - SILENT):
        raise UnfitSchema(f"schema has {unknown[0]}, which is not checked")
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if unknown := [k for k in kinds if k not in _TYPES]:
        raise UnfitSchema(f"schema has the unknown type {unknown[0]}")
    if kinds and not any(_TYPES[k](value) for k in kinds):
        yield f"{at}: not of type {'/'.join(kinds)}"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{at}: not one of the allowed values"
    if "const" in schema and canonical(value) != canonical(schema["const"]):
        yield f"{at}: not the allowed value"
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            yield f"{at}: too short or too long"
    if _TYPES["number"](value):
        if value < schema.get("minimum", value):
            yield f"{at}: too small"
        if value > schema.get("maximum", value):
            yield f"{at}: too large"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value)
        for k, v in value.items():
            if k in known:
                yield from faults(known[k], v, f"{at}.{k}")
            else:
                yield from faults(schema.get("additionalProperties", True), v, f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for i, v in enumerate(value):
            yield from faults(schema["items"], v, f"{at}[{i}]")


def message(call_id: str, tool: str | None, arguments: str | None, schema: str | None, content: str | None) -> tuple[str, str | None]:
    """The canonical JSON of a call with its result, and what is wrong with its arguments, if anything.

    Arguments that are no JSON, or that UTF-8 cannot hold, are written as the text they came as.
    """
    problem, value = None, arguments
    if schema is None:
        problem = "unknown tool"
    try:
        value = json.loads(arguments or "")
        canonical(value).encode()
    except (ValueError, RecursionError):
        value, problem = arguments, problem or "arguments are not JSON"
    else:
        if schema is not None:
            try:
                problem = next(faults(json.loads(schema), value), None)
            except UnfitSchema as why:
                problem = str(why)
            except (ValueError, TypeError, AttributeError, RecursionError):
                problem = "schema cannot be read"
    return canonical({"id": call_id, "tool": tool, "arguments": value, "result": content}), problem


def depths(calls: DataFrame) -> DataFrame:
    """(chat, call_id, depth): how many calls must come before each call, one after the other.

    ``calls`` names at most one call that each call waits for. Every round doubles the number of
    steps followed towards the start, so a chain of a million calls takes 20 rounds. Calls that wait
    for each other in a circle, or for one that does, have no depth.
    """
    known = calls.select("chat", F.col("call_id").alias("up"))
    up = calls.select("chat", "call_id", F.col("after").alias("up")).join(known.withColumn("known", F.lit(1)), ["chat", "up"], "left")
    steps = saved(up.select("chat", "call_id", F.when(F.col("known") == 1, F.col("up")).alias("up"), F.col("known").cast("long").alias("depth")).fillna({"depth": 0}), "depths")
    for _ in range(max(steps.count(), 1).bit_length()):
        if steps.where("up is not null").isEmpty():
            break
        further = steps.select("chat", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        moved = steps.where("up is not null").join(further, ["chat", "up"]).select("chat", "call_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"))
        steps = saved(steps.where("up is null").union(moved.select(steps.columns)), "depths")
    return steps.select("chat", "call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """(chat, position, call_id, message, problem): every call with its result, in an order in which it can be made.

    ``calls`` has the columns CALL, with ``after`` the id of the call that must be made before, or
    null; ``results`` has RESULT; ``tools`` has (tool, schema). Positions count from 0 in each chat:
    calls that wait for nothing first, then those that wait for them, by turn within each step.
    ``problem`` is null, or says why a call is unfit: arguments that are not JSON or break the
    tool's schema, an unknown tool, a missing result, or a circle of calls, which come last.
    A call or result given twice counts once, as its earliest turn has it; rows without chat or id,
    results without a call and other columns are left out. A call that waits for an unknown one
    waits for nothing.
    """

    def once(rows: DataFrame, columns: list[str]) -> DataFrame:
        rest = F.struct(*(F.col(c) for c in columns[2:]))
        rows = rows.where("chat is not null and call_id is not null").groupBy("chat", "call_id").agg(F.min(rest).alias("r"))
        return rows.select("chat", "call_id", "r.*")

    calls, results = saved(once(calls.select(CALL), CALL), "calls"), once(results.select(RESULT), RESULT)
    answered = results.select("chat", "call_id", "content", F.lit(True).alias("answered"))
    schemas = tools.groupBy("tool").agg(F.min("schema").alias("schema"))
    rows = calls.join(answered, ["chat", "call_id"], "left").join(schemas, "tool", "left").join(depths(calls), ["chat", "call_id"])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            made = [message(*r) for r in batch[["call_id", "tool", "arguments", "schema", "content"]].itertuples(index=False)]
            out = batch[["chat", "call_id", "turn", "depth"]].copy()
            out["message"], wrong = (list(x) for x in zip(*made, strict=True)) if made else ([], [])
            out["problem"] = [
                w or ("calls wait for each other" if d is None else None if a else "no result") for w, d, a in zip(wrong, batch["depth"], batch["answered"], strict=True)
            ]
            yield out

    kind = {f.name: f.dataType.simpleString() for f in calls.schema}
    schema = f"chat {kind['chat']}, call_id {kind['call_id']}, turn {kind['turn']}, depth long, message string, problem string"
    ready = rows.select("chat", "call_id", "turn", "tool", "arguments", "schema", "content", "answered", "depth").mapInPandas(write, schema)
    # A chat may hold a large part of all calls, so they are numbered over all chats, which no task has to sort alone.
    spark = calls.sparkSession
    ranked = with_row_number(spark, ready, [F.col("chat"), F.asc_nulls_last("depth"), F.col("turn"), F.col("call_id")], "n", new_folder(spark, "ordered-calls"))
    starts = ranked.groupBy("chat").agg(F.min("n").alias("first"))
    return ranked.join(starts, "chat").select("chat", (F.col("n") - F.col("first")).alias("position"), "call_id", "message", "problem")
