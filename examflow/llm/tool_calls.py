"""Tool calls in conversations: linked to their results, ordered, checked and written as canonical JSON.

Messages are rows (conv_id, turn, role, text). An assistant's text may be `{"tool_calls": [{"id", "name",
"arguments"}]}`, and a tool's text `{"tool_call_id", "content"}`. An argument `"$id"` stands for the result of
another call, which then has to come first.

Everything runs as DataFrame operations on single messages and calls; no conversation is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.llm.sharding import numbered
from examflow.llm.tables import settled

KEY = ["conv_id", "call_id"]


def _text(json: Column, path: str) -> Column:
    return F.try_variant_get(json, path, "string")


def _calls(messages: DataFrame) -> DataFrame:
    """One row per call; arguments as canonical JSON, with the calls they refer to."""
    listed = messages.select("conv_id", "turn", F.posexplode(F.try_variant_get("json", "$.tool_calls", "array<variant>")).alias("place", "call"))
    arguments = F.to_json(F.try_variant_get("call", "$.arguments", "variant"))
    return listed.select("conv_id", _text(F.col("call"), "$.id").alias("call_id"), "turn", "place", _text(F.col("call"), "$.name").alias("name"),
                         arguments.alias("arguments")) \
        .withColumn("refers_to", F.array_distinct(F.coalesce(F.regexp_extract_all("arguments", F.lit(r'"\$([^"\\]+)"'), 1), F.array().cast("array<string>"))))


def _levels(calls: DataFrame) -> DataFrame:
    """`(conv_id, call_id, level, after)`: a call's level lies above, and its turn `after` not before, all it refers to.

    Each round settles the calls whose references are all settled, so there are as many rounds as the longest
    chain of references. Calls that refer to each other in a circle get no row.
    """
    ids = calls.groupBy(*KEY).agg(F.min("turn").alias("turn"))
    needs = calls.select(*KEY, F.explode("refers_to").alias("needed")).distinct() \
        .join(ids.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"])
    waiting = settled(ids.join(needs.groupBy(*KEY).agg(F.collect_set("needed").alias("needed")), KEY, "left"))
    done = settled(waiting.filter("needed is null").select(*KEY, F.lit(0).alias("level"), F.col("turn").alias("after")))
    waiting = waiting.filter("needed is not null")
    before, now = -1, done.count()
    while now > before:
        ready = waiting.join(done, KEY, "left_anti").withColumn("n", F.size("needed")).withColumn("need", F.explode("needed")) \
            .join(done.select("conv_id", F.col("call_id").alias("need"), "level", "after"), ["conv_id", "need"]) \
            .groupBy(*KEY, "turn", "n").agg(F.count("*").alias("met"), F.max("level").alias("level"), F.max("after").alias("after")).filter("met = n")
        done = settled(done.unionByName(ready.select(*KEY, (F.col("level") + 1).alias("level"), F.greatest("turn", "after").alias("after"))))
        before, now = now, done.count()
    return done


def _with_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """`calls` with `errors`: how each call breaks its tool's schema. All schemas together are one value that every task gets."""
    parameter = F.struct("parameter", "type", "required")
    tools = schemas.filter("tool is not null").groupBy("tool").agg(F.collect_list(parameter).alias("parameters")) \
        .agg(F.map_from_entries(F.collect_list(F.struct("tool", "parameters")))).scalar()
    given = F.try_variant_get(F.try_parse_json(F.coalesce("arguments", F.lit("{}"))), "$", "map<string, variant>")
    calls = calls.withColumn("tools", tools).withColumn("parameters", F.when(F.col("name").isNotNull(), F.try_element_at("tools", F.col("name")))) \
        .withColumn("given", given)

    def check(p: Column) -> Column:
        value = F.col("given")[p["parameter"]]
        found = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
        fits = F.when(p["type"] == "integer", found == "BIGINT").when(p["type"] == "number", found.isin("BIGINT", "DECIMAL", "DOUBLE")) \
            .otherwise(found == F.upper(p["type"]))
        # A reference has the type of a result, which is not known here.
        fits = fits | F.coalesce(F.try_variant_get(value, "$", "string"), F.lit("")).startswith("$")
        return F.when(~F.map_contains_key("given", p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))) \
            .when(~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type: "), p["parameter"]))

    unknown = F.transform(F.array_except(F.map_keys("given"), F.transform("parameters", lambda p: p["parameter"])), lambda k: F.concat(F.lit("unexpected "), k))
    errors = F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool"))).when(F.col("given").isNull(), F.array(F.lit("arguments are no object"))) \
        .otherwise(F.concat(F.array_compact(F.transform("parameters", check)), unknown))
    return calls.withColumn("errors", F.array_sort(errors)).drop("tools", "parameters", "given")


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """`(conv_id, position, call_id, errors, record)`: each conversation as JSON records in a valid order.

    A call and its result form one record; other messages are records of their own. `position` counts from 0 in each
    conversation: by turn, but a call comes after the calls it refers to. `errors` lists what is wrong with a
    call (its arguments against `schemas`, rows (tool, parameter, type, required) with JSON type names; no result;
    a circle of references) or result (no call, or a repeated result) and is empty otherwise. Records have sorted keys
    and no white space.

    Exactly repeated messages count once. Of several results for a call the earliest is linked, to each call with that
    id, and the others are records of their own. Texts that are not JSON, or null, or list no calls, are plain messages. Rows without conv_id form one conversation, and calls without an id are never linked.
    """
    # As text, so that messages without a conversation meet each other in joins.
    conversation = F.coalesce(F.col("conv_id").cast("bigint").cast("string"), F.lit("none"))
    plain = messages.select(conversation.alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), "role", "text").distinct()
    plain = settled(plain)
    read = plain.withColumn("json", F.when(F.col("role").isin("assistant", "tool"), F.try_parse_json("text")))
    calls = settled(_calls(read.filter("role = 'assistant'")))
    results = read.filter("role = 'tool'").select("conv_id", _text(F.col("json"), "$.tool_call_id").alias("call_id"), "turn", "text",
                                                  F.to_json(F.try_variant_get("json", "$.content", "variant")).alias("result"))
    place = F.struct("turn", "result", "text")
    first = results.groupBy(*KEY).agg(F.min(place).alias("first")).select(*KEY, "first", F.col("first.result").alias("result"), F.lit(True).alias("answered"))

    linked = _with_errors(calls, schemas).join(first, KEY, "left").join(_levels(calls), KEY, "left")
    errors = F.concat("errors", F.array_compact(F.array(
        F.when(F.col("answered").isNull(), F.lit("no result")), F.when(F.col("level").isNull() & F.col("call_id").isNotNull(), F.lit("circular reference")))))
    call_record = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("result").alias("result")))
    call_rows = linked.select("conv_id", F.coalesce("after", "turn").alias("at"), F.coalesce("level", F.lit(0)).alias("level"), "turn", "place", "call_id",
                              errors.alias("errors"), call_record.alias("record"))

    none = F.array().cast("array<string>")
    message_record = F.to_json(F.struct(F.col("text").alias("content"), "role"))
    spoken = read.filter("role is null or role <> 'tool'").filter(F.coalesce(F.size(F.try_variant_get("json", "$.tool_calls", "array<variant>")), F.lit(0)) <= 0) \
        .select("conv_id", F.col("turn").alias("at"), F.lit(0).alias("level"), "turn", F.lit(-1).alias("place"), F.lit(None).cast("string").alias("call_id"),
                none.alias("errors"), message_record.alias("record"))
    used = first.join(calls.select(*KEY).distinct(), KEY, "left_semi").select(*KEY, "first")
    why = F.when(F.col("first").isNull(), F.lit("no call")).otherwise(F.lit("repeated result"))
    unlinked = results.join(used, KEY, "left").filter(~F.col("first").eqNullSafe(place)) \
        .select("conv_id", F.col("turn").alias("at"), F.lit(0).alias("level"), "turn", F.lit(-1).alias("place"), "call_id",
                F.array(why).alias("errors"), F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"))).alias("record"))

    rows = numbered(call_rows.unionByName(spoken).unionByName(unlinked), ["conv_id", "at", "level", "turn", "place", "record"], "row")
    starts = rows.groupBy("conv_id").agg(F.min("row").alias("first"))
    return rows.join(starts, "conv_id").select(F.col("conv_id").try_cast("bigint").alias("conv_id"), (F.col("row") - F.col("first")).alias("position"), "call_id", "errors", "record")
