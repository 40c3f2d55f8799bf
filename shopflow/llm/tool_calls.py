"""Tool calls of conversations: linked to results, ordered, checked and serialised."""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import checkpoint_root

JSON_TYPES = {"object": dict, "array": list, "string": str, "integer": int,
              "number": (int, float), "boolean": bool, "null": type(None)}


def canonical_json(value) -> str:
    """Sorted keys, no white space, whole floats as integers, text unescaped."""
    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() and abs(x) < 2**53 else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                      allow_nan=False)


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks a JSON schema made of ``type``, ``enum``, ``minimum``,
    ``maximum``, ``required``, ``properties``, ``additionalProperties``, ``items``."""
    kind = schema.get("type")
    if kind and (not isinstance(value, JSON_TYPES[kind])
                 or isinstance(value, bool) and kind != "boolean"):
        return [f"{at}: not {kind}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not (
            schema.get("minimum", value) <= value <= schema.get("maximum", value)):
        errors.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", [])
                   if name not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{at}.{name}: unknown" for name in sorted(value) if name not in known]
        for name in sorted(known.keys() & value.keys()):
            errors += schema_errors(value[name], known[name], f"{at}.{name}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{i}]")
    return errors


def dependency_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of calls that need others of their conversation.

    A level is one more than the highest level it needs; calls without needs have
    level 0 and no row. Each round frees the calls whose needs are all placed, so
    there are as many rounds as levels. Calls on or behind a cycle get level null.
    """
    checkpoint_root(calls.sparkSession)
    ids = calls.select(F.col("conv_id").alias("in_conv"), F.col("call_id").alias("existing"))
    left = calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("need")) \
        .join(ids, (F.col("conv_id") == F.col("in_conv")) & (F.col("need") == F.col("existing")),
              "left_semi").checkpoint()
    open_edges, levels = left.count(), []
    while open_edges:
        waiting = left.select(F.col("conv_id").alias("in_conv"), F.col("call_id").alias("waits")) \
            .distinct()
        held = left.join(waiting, (F.col("conv_id") == F.col("in_conv"))
                         & (F.col("need") == F.col("waits")), "left_semi").checkpoint()
        count = held.count()
        stuck = count == open_edges
        placed = left if stuck else left.join(held, ["conv_id", "call_id"], "left_anti")
        level = F.lit(None if stuck else len(levels) + 1).cast("int").alias("level")
        levels.append(placed.select("conv_id", "call_id", level).distinct())
        left, open_edges = held, 0 if stuck else count
    return reduce(DataFrame.unionByName, levels) if levels else \
        left.select("conv_id", "call_id", F.lit(None).cast("int").alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result without a call, with its canonical JSON.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON) and ``needs``
    (ids of calls whose results it uses); ``results`` has ``conv_id, call_id,
    content``; ``schemas`` maps a tool's name to the schema of its arguments.
    ``position`` numbers a turn's calls so that each stands after what it needs,
    ties by id. ``status`` is the first that holds of ``no call``, ``cyclic``,
    ``invalid`` (``errors`` says where), ``no result`` and ``linked``. If an id
    occurs more than once in a conversation, the smallest row counts, and other
    calls that differ from it are ``repeated id``. Calls without conversation or id are ``no id``; results
    without them are left out, for nothing tells what they answer.
    """
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = ["turn", "name", "arguments", "needs"]
    calls = calls.select("conv_id", "call_id", *fields).distinct()
    same_id = Window.partitionBy("conv_id", "call_id").orderBy(*fields)
    numbered = calls.where(known).withColumn("copy", F.row_number().over(same_id))
    kept_out = numbered.where("copy > 1").select(
        "conv_id", "call_id", "turn", "name", "arguments", F.lit("repeated id").alias("fault")) \
        .unionByName(calls.where(~known).select(
            "conv_id", "call_id", "turn", "name", "arguments", F.lit("no id").alias("fault")))
    calls = numbered.where("copy = 1").select("conv_id", "call_id", *fields)
    results = results.where(known).groupBy("conv_id", "call_id") \
        .agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    levels = dependency_levels(calls).withColumn("needing", F.lit(True))
    turn = Window.partitionBy("conv_id", "turn").orderBy(F.col("level").asc_nulls_last(), "call_id")
    ordered = calls.join(levels, ["conv_id", "call_id"], "left") \
        .withColumn("cyclic", F.col("needing").isNotNull() & F.col("level").isNull()) \
        .withColumn("level", F.when(~F.col("cyclic"), F.coalesce("level", F.lit(0)))) \
        .withColumn("position", F.row_number().over(turn)).withColumn("called", F.lit(True))
    linked = ordered.join(results.hint("shuffle_hash"), ["conv_id", "call_id"], "full") \
        .select("conv_id", "turn", "position", "call_id", "name", "arguments", "content",
                "called", "cyclic", "answered", F.lit(None).cast("string").alias("fault")) \
        .unionByName(kept_out.withColumn("called", F.lit(True)), allowMissingColumns=True)

    def run(batches):
        for batch in batches:
            rows = [_serialised(row, schemas) for row in batch.to_pylist()]
            yield pa.record_batch(
                [*batch.columns[:5], *(pa.array([row[i] for row in rows], pa.string())
                                       for i in range(3))],
                names=[*batch.schema.names[:5], "status", "errors", "message"])

    kinds = {f.name: f.dataType.simpleString() for f in linked.schema}
    return linked.mapInArrow(run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, position int, "
                             "call_id string, name string, status string, errors string, "
                             "message string")


def _serialised(row: dict, schemas: dict[str, dict]) -> tuple[str, str | None, str]:
    """Status, errors and canonical JSON of a linked row."""
    errors, arguments = [], None
    if row["called"]:
        try:
            arguments = json.loads(row["arguments"] or "null")
            canonical_json(arguments)
            errors = schema_errors(arguments, schemas[row["name"]]) if row["name"] in schemas \
                else ["unknown tool"]
        except (ValueError, RecursionError):
            # Also numbers beyond a double, and nesting too deep to follow.
            arguments, errors = None, ["arguments are not JSON"]
    status = row["fault"] or "no call" if row["fault"] or not row["called"] else "cyclic" if row["cyclic"] else \
        "invalid" if errors else "linked" if row["answered"] else "no result"
    message = canonical_json({"id": row["call_id"], "name": row["name"], "arguments": arguments,
                              "result": row["content"]})
    return status, "; ".join(errors) or None, message
