"""Tool calls of conversations, linked to their results and put in a valid order.

Calls and results meet in a join on conversation and call identifier, so a
conversation of any length is spread over all tasks. Arguments are checked
against the tool's schema and written as canonical JSON: keys in order, no
white space, whole numbers without a fraction. An argument ``{"$ref": id}``
stands for the result of another call, which must then come first.
"""

from __future__ import annotations

import json
import math
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktext.llm.workers import prepare_workers
from sparktext.session import materialize

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def canonical_json(value: Any) -> str:
    """The one way to write ``value``; raises ValueError for numbers that JSON lacks."""
    def plain(x: Any) -> Any:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and math.isfinite(x) and x == int(x) and abs(x) < 1e21 else x
    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def references(value: Any) -> list[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$ref"} and isinstance(value["$ref"], str):
            return [value["$ref"]]
        value = list(value.values())
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def schema_error(value: Any, schema: dict, at: str = "$") -> str | None:
    """First departure from a JSON schema (type, enum, properties, required, additionalProperties, items)."""
    if isinstance(value, dict) and set(value) == {"$ref"}:
        return None  # known only when the other call has run
    kind = schema.get("type")
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and value == math.floor(value) if number and math.isfinite(value) else False}
    if kind and not fits.get(kind, isinstance(value, _TYPES.get(kind, object))):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, item in value.items():
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"{at}.{name}: unknown"
            if error := schema_error(item, known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, v in enumerate(value) if (e := schema_error(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def _ordered(calls: DataFrame) -> DataFrame:
    """Add ``step``: calls sorted by step and position come after the calls that they refer to.

    Where references only point back, the position alone is such an order and
    the step is 0. Other calls are moved behind what they wait for, one link
    of a chain at a time. Calls that wait for each other have no step.
    """
    key = ["conv_id", "call_id"]
    needs = calls.select(*key, "position", F.explode("refs").alias("needed")).join(
        calls.select("conv_id", F.col("call_id").alias("needed"), F.col("position").alias("needed_at")), ["conv_id", "needed"])
    wrong = needs.where("needed_at >= position").select("conv_id").distinct()
    needs = materialize(needs.join(wrong, "conv_id", "left_semi").select(*key, "needed"))
    done = None
    waiting = materialize(needs.select(*key).union(needs.select("conv_id", "needed")).distinct())
    step = 0
    while not waiting.isEmpty():
        blocked = needs.join(waiting.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").select(*key).distinct()
        free = materialize(waiting.join(blocked, key, "left_anti").withColumn("step", F.lit(step)))
        if free.isEmpty():
            free = waiting.withColumn("step", F.lit(None).cast("int"))
        done = free if done is None else done.union(free)
        waiting = materialize(waiting.join(free, key, "left_anti"))
        step += 1
    return calls.withColumn("step", F.lit(0)) if done is None else (
        calls.join(done.withColumn("moved", F.lit(True)), key, "left").withColumn("step", F.when(F.col("moved"), F.col("step")).otherwise(0)).drop("moved"))


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call of ``calls(conv_id, call_id, position, name, arguments)``.

    ``results(conv_id, call_id, position, content)`` are joined by
    identifier; of several results the first counts. Returns ``(conv_id,
    call_id, position, step, name, arguments, error, result)``. Calls of a
    conversation are in a valid order when sorted by ``step`` and
    ``position``; a null step marks calls that wait for each other.
    ``arguments`` is canonical JSON, null if it was no JSON; ``error`` names
    the first departure from the tool's schema in ``schemas``, null if there
    is none. A call without result has a null ``result``; results without a
    call are left out. Rows that repeat an identifier in a conversation count
    once, the first by position; rows without one are left out. Other columns
    are ignored; an empty table gives an empty result.
    """
    prepare_workers(calls.sparkSession)

    @F.pandas_udf("arguments string, error string, refs array<string>")
    def checked(name: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        rows = []
        for tool, text in zip(name, arguments):
            try:
                value = json.loads(text if text is not None else "{}")
                error = schema_error(value, schemas[tool]) if tool in schemas else "unknown tool"
                rows.append((canonical_json(value), error, references(value)))
            except (ValueError, RecursionError):
                rows.append((None, "not valid JSON", []))
        return pd.DataFrame(rows, columns=["arguments", "error", "refs"])

    key = ["conv_id", "call_id"]
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    at = F.coalesce(F.col("position").cast("long"), F.lit((1 << 63) - 1)).alias("position")
    one = calls.where(known).groupBy(*key).agg(F.min(F.struct(at, "name", "arguments")).alias("c"))
    parsed = one.select(*key, "c.position", "c.name", checked("c.name", "c.arguments").alias("p")).select(
        *key, "position", "name", "p.arguments", "p.error", "p.refs")
    first = results.where(known).groupBy(*key).agg(F.min(F.struct(at, "content")).alias("r")).select(*key, F.col("r.content").alias("result"))
    return _ordered(materialize(parsed)).join(first, key, "left").select(
        *key, "position", "step", "name", "arguments", "error", "result")
