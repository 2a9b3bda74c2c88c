"""Turn tool calls and their results into ordered, checked training records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.llm.storage import stage

# What Spark calls the JSON values that fit each type a schema can name.
TYPES = {
    "integer": r"^(?:BIGINT|DECIMAL\([0-9]+,0\))$", "number": "^(?:BIGINT|DECIMAL|DOUBLE|FLOAT)", "boolean": "^BOOLEAN$",
    "string": "^STRING$", "array": "^ARRAY", "object": "^OBJECT",
}


def quoted(text: Column) -> Column:
    """``text`` as a JSON string."""
    listed = F.to_json(F.array(text))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth): the longest chain of calls that must come before, 0 for a call that needs none, null behind a circle.

    ``needs`` lists call ids; those that the conversation lacks don't count.
    Each round doubles the steps to the calls that a row points to, so the
    number of rounds is the logarithm of the longest chain.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"))
    needed = calls.select("conv_id", "call_id", F.explode("needs").alias("up")).distinct().join(known, ["conv_id", "up"], "left_semi")
    # A row without ``up`` ends a path of ``depth`` calls.
    ends = calls.select("conv_id", "call_id").join(needed, ["conv_id", "call_id"], "left_anti")
    rows = stage(needed.select("conv_id", "call_id", "up", F.lit(1).cast("long").alias("depth")).unionByName(ends.withColumns({"up": F.lit(None).cast("string"), "depth": F.lit(0).cast("long")})), "depths")
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    steps = 1
    # A path with as many steps as there are calls runs in a circle.
    while steps < most and not rows.filter("up is not null").isEmpty():
        above = rows.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        longer = rows.join(above, ["conv_id", "up"], "left").select("conv_id", "call_id", F.col("further").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        rows = stage(longer.groupBy("conv_id", "call_id", "up").agg(F.max("depth").alias("depth")), "depths")
        steps *= 2
    return rows.groupBy("conv_id", "call_id").agg(F.when(F.count("up") == 0, F.max("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its result, place in the order, validity and canonical JSON.

    ``calls`` has conv_id, turn, call_id, needs (the call whose result it uses,
    an array of several, or null), tool and arguments (a JSON object); ``results`` has conv_id,
    call_id and content; ``schemas`` has tool, parameter, type and required.
    Sorting a conversation by depth, turn and call_id puts every call after
    all those it needs.  A call is valid if its arguments fit its tool's schema.
    Arguments keep their
    JSON types and are written with sorted keys and without blanks.  Of repeated
    calls or results, the first turn and the smallest content count.  Rows
    without conv_id or call_id link to nothing and are left out.
    """
    if dict(calls.dtypes)["needs"] == "string":
        calls = calls.withColumn("needs", F.array("needs"))
    calls = calls.filter("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id").agg(
        F.min(F.struct("turn", "needs", "tool", "arguments")).alias("c")
    ).select("conv_id", "call_id", "c.*")
    calls = stage(calls, "calls")
    answers = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    rules = schemas.groupBy("tool").agg(F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required")))).alias("rules"))

    linked = calls.join(call_depths(calls), ["conv_id", "call_id"]).join(answers, ["conv_id", "call_id"], "left").join(rules, "tool", "left")
    linked = linked.withColumn("json", F.try_parse_json("arguments")).withColumn("given", F.try_variant_get("json", "$", "map<string,variant>"))

    def fits(entry: Column) -> Column:
        kind = F.try_element_at(F.col("rules"), entry["key"])["type"]
        found = F.schema_of_variant(entry["value"])
        return F.coalesce(reduce(Column.__or__, [(kind == name) & found.rlike(pattern) for name, pattern in TYPES.items()]), F.lit(False))

    present = F.forall(F.map_entries("rules"), lambda r: ~r["value"]["required"] | F.map_contains_key("given", r["key"]))
    valid = F.coalesce(F.forall(F.map_entries("given"), fits) & present, F.lit(False))

    # Variants keep the keys of objects sorted, at every depth.
    arguments = F.when(F.col("given").isNotNull(), F.to_json("json"))
    text = lambda name: F.coalesce(quoted(F.col(name).cast("string")), F.lit("null"))
    record = F.concat(
        F.lit('{"arguments":'), F.coalesce(arguments, F.lit("null")), F.lit(',"id":'), text("call_id"),
        F.lit(',"result":'), F.when(F.col("content").isNull(), "null").otherwise(text("content")), F.lit(',"tool":'), F.when(F.col("tool").isNull(), "null").otherwise(text("tool")), F.lit("}"),
    )
    return linked.select("conv_id", "turn", "call_id", "depth", "tool", F.coalesce("answered", F.lit(False)).alias("answered"), valid.alias("valid"), record.alias("record"))


def formatted_turns(turns: DataFrame, linked: DataFrame) -> DataFrame:
    """Every turn of every conversation, in order, with the calls made in it.

    ``turns`` has conv_id, turn, role and text; ``linked`` comes from
    ``link_tool_calls``.  ``calls`` lists a turn's calls by depth and call_id
    and is empty where there are none.  Calls of a turn that ``turns`` lacks
    stand in a row without role and text.
    """
    call = F.struct(F.col("depth").isNull().alias("in_circle"), "depth", "call_id", "tool", "answered", "valid", "record")
    calls = linked.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(call)).alias("calls"))
    both = turns.select("conv_id", "turn", "role", "text").join(calls, ["conv_id", "turn"], "full")
    return both.withColumn("calls", F.coalesce("calls", F.array().cast(calls.schema["calls"].dataType))).orderBy("conv_id", "turn", "role", "text")
