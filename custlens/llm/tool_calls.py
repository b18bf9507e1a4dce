"""Tool calls of conversations, linked with their results for chat training.

Calls meet their results in a hash join on the call id.  A call that needs the
result of another one comes after it, so each call gets a level: one more than
the call it waits for.  Arguments are checked against the tool's schema, and
the whole exchange is written as canonical JSON, in which all keys are sorted.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What JSON types look like in a variant's schema.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def call_levels(calls: DataFrame) -> DataFrame:
    """How many calls each call of a conversation waits for, one after the other.

    Each step doubles the distance that a call looks back along ``after``, so
    a chain of n calls takes log2(n) steps.  Calls that wait for each other in
    a circle have a null level.  A call that waits for an unknown one is first.
    """
    known = calls.dropna(subset=["conv_id", "call_id"]).groupBy("conv_id", "call_id").agg(F.min("after").alias("after"))
    parents = known.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("step"))
    # First calls wait for none; in a join they would all share one key.
    first = known.where("after is null").select("conv_id", "call_id", F.col("after").alias("back"), F.lit(0).cast("long").alias("level"))
    others = known.where("after is not null").join(parents, ["conv_id", "after"], "left")
    others = others.select("conv_id", "call_id", F.when(F.col("step") == 1, F.col("after")).alias("back"), F.coalesce("step", F.lit(0)).cast("long").alias("level"))
    chain = first.union(others).checkpoint()
    total, reach = chain.count(), 1
    while reach <= total and not chain.where("back is not null").isEmpty():
        before = chain.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more"))
        moving = chain.where("back is not null").join(before, ["conv_id", "back"])
        moving = moving.select("conv_id", "call_id", F.col("further").alias("back"), (F.col("level") + F.col("more")).alias("level"))
        chain = chain.where("back is null").union(moving).checkpoint()
        reach *= 2
    return chain.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("level")).alias("level"))


def _problems(schemas: Mapping[str, Mapping[str, tuple[str, bool]]]) -> Column:
    """What is wrong with ``fields``, the arguments as a map, for the tool ``name``."""
    given = F.map_keys("fields")
    checks = F.when(F.col("fields").isNull(), F.array(F.lit("arguments are no object")))
    for name, parameters in schemas.items():
        wrong = []
        for parameter, (kind, required) in parameters.items():
            value = F.schema_of_variant(F.try_element_at("fields", F.lit(parameter)))
            missing = F.when(~F.array_contains(given, parameter), f"{parameter} is missing") if required else F.lit(None).cast("string")
            wrong += [missing, F.when(~value.rlike(f"^({TYPES[kind]})$"), f"{parameter} is no {kind}")]
        unknown = F.transform(F.array_except(given, F.array(*map(F.lit, parameters)).cast("array<string>")), lambda p: F.concat(p, F.lit(" is unknown")))
        checks = checks.when(F.col("name") == name, F.concat(F.array_compact(F.array(*wrong).cast("array<string>")), F.array_sort(unknown)))
    return checks.otherwise(F.array(F.lit("unknown tool")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping[str, tuple[str, bool]]]) -> DataFrame:
    """Link calls with results, order and validate them, and write canonical JSON.

    ``calls`` has conv_id, turn, call_id, after (the call_id whose result it
    needs, or null), name and arguments (JSON text).  ``results`` has conv_id,
    call_id, turn and content; of several results the earliest counts.  An id
    names a call within its conversation only.  ``schemas``
    gives each tool's parameters as {name: (type, required)}, with a type of
    ``TYPES``.  Returns conv_id, level, turn, call_id, answered, problems (an
    empty array for a valid call) and message, ordered so that within a
    conversation every call follows the one it waits for.

    Rows that repeat a call_id all stay and share level and result.  A call
    without id or conversation has level 0 and no result.  Arguments that aren't JSON stay in
    the message as text.  Results without a call are left out.
    """
    keys = ["conv_id", "call_id"]
    answers = results.dropna(subset=keys).groupBy(keys).agg(F.min(F.struct("turn", "content")).alias("answer"))
    linked = call_levels(calls).join(answers, keys, "left")
    rows, named = calls.select("conv_id", "turn", "call_id", "name", "arguments"), F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    alone = rows.where(~named).withColumns({"level": F.lit(0).cast("long"), "answer": F.lit(None).cast(linked.schema["answer"].dataType)})
    rows = rows.where(named).join(linked, keys).unionByName(alone)
    rows = rows.withColumn("parsed", F.try_parse_json("arguments")).withColumn("fields", F.expr("try_variant_get(parsed, '$', 'map<string,variant>')"))
    problems = F.concat(_problems(schemas), F.when(F.col("level").isNull(), F.array(F.lit("waits for itself"))).otherwise(F.array().cast("array<string>")))
    # Keys in alphabetical order; a variant sorts its own.
    text = lambda c: F.to_json(F.struct(F.col(c).alias("x")))
    arguments = F.coalesce(F.to_json("parsed"), F.regexp_extract(text("arguments"), r'^(?s)\{"x":(.*)\}$', 1))
    quoted = lambda key, c: F.when(F.col(c).isNotNull(), F.concat(F.lit(f'"{key}":'), F.regexp_extract(text(c), r'^(?s)\{"x":(.*)\}$', 1)))
    parts = [F.when(arguments != "", F.concat(F.lit('"arguments":'), arguments)), quoted("id", "call_id"), quoted("name", "name"), quoted("result", "answer.content")]
    rows = rows.select(
        "conv_id",
        "level",
        "turn",
        "call_id",
        F.col("answer").isNotNull().alias("answered"),
        problems.alias("problems"),
        F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")).alias("message"),
    )
    return rows.orderBy("conv_id", "level", "turn", "call_id")
