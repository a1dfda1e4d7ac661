"""Linking tool calls with their results and checking them for chat training.

Calls and results are hash-joined by conversation and call id. A call may
build on the results of others; its step is one more than theirs, so sorting
by step puts every call after what it needs. Arguments are checked against the
tool's declared parameters, and call and result become one canonical JSON
text: sorted keys, no blanks, one spelling per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.sources.scratch import Scratch

CALL = ["conv_id", "call_id"]


def kind_of(value: Column) -> Column:
    """JSON Schema's name for the type of a variant value."""
    name = F.schema_of_variant(value)
    return (F.when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").when(name == "STRING", "string")
            .when(name == "BOOLEAN", "boolean").when(name == "BIGINT", "integer").when(name == "VOID", "null").otherwise("number"))


def argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``errors``: sorted codes of what is wrong with the
    arguments, empty if nothing is. ``tools`` has a row per parameter."""
    declared = tools.groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"))
    given = F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string,variant>")
    kinds = F.transform_values("given", lambda _, v: kind_of(v))
    fits = lambda name, kind: (kind == F.col("types")[name]) | ((kind == "integer") & (F.col("types")[name] == "number"))
    coded = lambda code, names: F.transform(names, lambda n: F.concat(F.lit(code + ":"), n))
    wrong = F.map_keys(F.map_filter("kinds", lambda k, v: F.map_contains_key("types", k) & ~F.coalesce(fits(k, v), F.lit(False))))
    errors = (F.when(F.col("types").isNull(), F.array(F.lit("unknown_tool")))
              .when(F.col("given").isNull(), F.array(F.lit("not_an_object")))
              .otherwise(F.array_sort(F.concat(
                  coded("missing", F.array_except("required", F.map_keys("given"))),
                  coded("undeclared", F.array_except(F.map_keys("given"), F.map_keys("types"))), coded("type", wrong)))))
    return (calls.withColumn("given", given).withColumn("kinds", kinds).join(declared, "tool", "left")
            .withColumn("errors", errors).drop("given", "kinds", "types", "required"))


def steps_of(calls: DataFrame, scratch: Scratch) -> DataFrame:
    """``step`` of each call: 0 if it needs no other, else one more than the
    latest it needs. Calls in a circle, or that need one, have none."""
    needs = scratch.store(calls.select(*CALL, F.explode("needs").alias("needed")).distinct().join(
        calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    waiting = needs
    ready = scratch.store(calls.select(*CALL).join(needs, CALL, "left_anti").withColumn("step", F.lit(0)))
    done, step = ready, 0
    while not waiting.isEmpty() and not ready.isEmpty():
        step += 1
        before = waiting
        waiting = scratch.store(waiting.join(ready.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti"))
        ready = scratch.store(before.select(*CALL).distinct().join(waiting, CALL, "left_anti").withColumn("step", F.lit(step)))
        done = done.union(ready)
    return done


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or unclaimed result: ``conv_id``, ``call_id``,
    ``step``, ``status``, ``errors`` and ``message`` (canonical JSON).

    ``calls`` has ``conv_id``, ``call_id``, ``tool``, ``arguments`` (JSON) and
    ``needs`` (ids of other calls, or null); ``results`` has ``conv_id``,
    ``call_id`` and ``content``; ``tools`` has ``tool``, ``parameter``,
    ``type`` and ``required``. Other columns are ignored. Of several calls or
    results with one id the first in sorted order counts. Rows without
    ``conv_id`` or ``call_id`` cannot be linked and are left out. An id in
    ``needs`` that names no call is ignored.

    Status: ``invalid`` (see ``errors``), ``circular`` (no order exists),
    ``unanswered``, ``uncalled`` (a result without call), or else ``ok``.
    """
    scratch = Scratch(calls.sparkSession, "tool-calls")
    known = " and ".join(f"{c} is not null" for c in CALL)
    first = lambda df, *columns: df.where(known).groupBy(*CALL).agg(F.min(F.struct(*columns)).alias("first")).select(*CALL, "first.*")
    asked = scratch.store(first(calls, "tool", "arguments", "needs"))
    answered = first(results, "content").withColumn("answered", F.lit(True))
    checked = argument_errors(asked, tools.select("tool", "parameter", "type", "required")).withColumn("asked", F.lit(True))
    linked = checked.join(steps_of(asked, scratch), CALL, "left").join(answered, CALL, "full")
    status = (F.when(F.col("asked").isNull(), "uncalled").when(F.size("errors") > 0, "invalid").when(F.col("step").isNull(), "circular")
              .when(F.col("answered").isNull(), "unanswered").otherwise("ok"))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.to_variant_object(F.array("arguments"))), F.lit("null"))
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.array(F.col(c).cast("string"))), r"(?s)^\[(.*)\]$", 1), F.lit("null"))
    message = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), quoted("call_id"), F.lit(',"result":'), quoted("content"),
                       F.lit(',"tool":'), quoted("tool"), F.lit("}"))
    return linked.select(*CALL, "step", status.alias("status"), F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
                         message.alias("message"))
