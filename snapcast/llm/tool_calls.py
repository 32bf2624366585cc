"""Tool calls of conversations, linked with their results and written as canonical JSON.

Calls and results are joined by call id. A call can name the calls whose results it uses; its step is its longest
distance from a call that needs none, so sorting by step puts every call after all that it needs. Stretches in which each
call needs one other are crossed by doubling jumps, so only calls that need several take a round each. Arguments are
checked against the tools' parameters. All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcast.llm.tables import kept


# A string, which stays as it is, or a whole number with a fraction of zeros.
WHOLE_NUMBER = r'("(?:[^"\\]++|\\.)*+")|(?<=[:,\[])(-?[0-9]+)\.0+(?=[],}])'


def ends_of_chains(single: DataFrame) -> DataFrame:
    """``call_id``, ``root`` and ``far`` for calls that need exactly one other (call_id, after): the first call back along the chain
    that doesn't, and how far it is. A chain that runs into a circle has no root."""
    known = single.select(F.col("call_id").alias("root"), F.lit(True).alias("open"))
    state = single.select("call_id", F.col("after").alias("root"), F.lit(1).cast("bigint").alias("far"))
    state = kept(state.join(known, "root", "left").select("call_id", "root", "far", F.coalesce("open", F.lit(False)).alias("open")))
    total, jump = state.count(), 1
    while jump <= total and not state.where("open").isEmpty():
        ahead = state.select(F.col("call_id").alias("root"), F.col("root").alias("next"), F.col("far").alias("more"), F.col("open").alias("still"))
        moved = state.where("open").join(ahead, "root").select("call_id", F.col("next").alias("root"), (F.col("far") + F.col("more")).alias("far"), F.col("still").alias("open"))
        state, jump = kept(state.where("not open").unionByName(moved)), 2 * jump
    return state.select("call_id", F.when(~F.col("open"), F.col("root")).alias("root"), "far")


def call_steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``call_id`` and ``step`` for each id in ``calls``. ``needs`` has a row (call_id, after) for each call that a call needs. The step
    is 0 for a call that needs none or only missing ones, else one more than the greatest step among those it needs. Calls in
    a circle, or that need one, have a null step."""
    ids = calls.where("call_id is not null").select("call_id").distinct()
    needs = needs.select("call_id", "after").distinct().join(ids, "call_id", "left_semi").join(ids.withColumnRenamed("call_id", "after"), "after", "left_semi")
    needs = kept(needs)
    numbers = needs.groupBy("call_id").agg(F.count("*").alias("n"), F.min("after").alias("after"))
    chains = ends_of_chains(numbers.where("n = 1").select("call_id", "after"))
    several = numbers.where("n > 1").select("call_id")

    # What calls with several needs wait for: ``root`` is another such call, or null where ``far`` is final.
    waits = needs.join(several, "call_id", "left_semi").join(chains.toDF("after", "root", "more"), "after", "left")
    in_circle = F.col("more").isNotNull() & F.col("root").isNull()
    waits = waits.select("call_id", F.coalesce("root", "after").alias("root"), (F.coalesce("more", F.lit(0)) + 1).alias("far"), in_circle.alias("circle"))
    waiting = several.select(F.col("call_id").alias("root"), F.lit(True).alias("waits"))
    waits = waits.join(waiting, "root", "left").select("call_id", F.when(F.col("waits") | F.col("circle"), F.col("root")).alias("root"), "far")
    waits = kept(waits)
    placed = None
    while True:
        ready = kept(waits.groupBy("call_id").agg(F.count("root").alias("open"), F.max("far").alias("step")).where("open = 0").select("call_id", "step"))
        placed = ready if placed is None else placed.unionByName(ready)
        if ready.isEmpty():
            break
        waits = waits.join(ready.select("call_id"), "call_id", "left_anti").join(ready.toDF("root", "more"), "root", "left")
        waits = kept(waits.select("call_id", F.when(F.col("more").isNull(), F.col("root")).alias("root"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far")))

    steps = placed.unionByName(ids.join(numbers, "call_id", "left_anti").withColumn("step", F.lit(0).cast("bigint")))
    along = chains.join(steps.toDF("root", "before"), "root").select("call_id", (F.col("far") + F.col("before")).alias("step"))
    return ids.join(steps.unionByName(along), "call_id", "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame, needs: DataFrame | None = None) -> DataFrame:
    """One row per call: conv_id, call_id, step, tool, problems and message.

    ``calls`` has conv_id, call_id, tool and arguments (JSON text); ``needs`` has call_id and after, a row for each call whose result
    a call uses, by default the columns of that name in ``calls``. ``results`` has call_id and result (text); ``parameters`` has tool, parameter, kind (a JSON type) and required, and is a
    small table that is sent to all workers. ``problems`` lists in name order what is wrong: arguments that are no JSON
    object, an unknown tool, missing, unknown or mistyped parameters, no result, several
    results (the smallest text is linked), or a circle of calls. ``message`` is the call with its result as JSON with sorted keys
    and no spaces; whole numbers are written without a fraction, and arguments that are no JSON are null. A call without id links to nothing. Repeated calls
    each keep their row. Other columns are left out.
    """
    answers = results.where("call_id is not null").groupBy("call_id").agg(F.min("result").alias("result"), F.count("*").alias("answers"))
    known = parameters.where("tool is not null and parameter is not null").groupBy("tool").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("kind", "required")))).alias("known")
    )
    rows = calls.select("conv_id", "call_id", "tool", F.try_parse_json("arguments").alias("arguments"))
    rows = rows.join(call_steps(calls, calls if needs is None else needs), "call_id", "left").join(answers, "call_id", "left").join(F.broadcast(known), "tool", "left")
    is_object = F.coalesce(F.schema_of_variant("arguments").startswith("OBJECT"), F.lit(False))
    given = F.when(is_object, F.expr("try_cast(arguments as map<string, variant>)"))
    rows = rows.withColumn("given", F.transform_values(given, lambda _, value: F.schema_of_variant(value)))
    shown = "case when {0} = 'BIGINT' or {0} like 'DECIMAL(%,0)' then 'integer' when {0} like 'DECIMAL%' or {0} = 'DOUBLE' then 'number' when {0} = 'STRING' then 'string' when {0} = 'BOOLEAN' then 'boolean' when {0} like 'ARRAY%' then 'array' when {0} like 'OBJECT%' then 'object' else 'null' end"
    missing = "transform(filter(map_entries(known), p -> p.value.required and not map_contains_key(given, p.key)), p -> 'missing ' || p.key)"
    wrong = f"""transform(filter(map_entries(given), g -> map_contains_key(known, g.key)
        and known[g.key].kind != {shown.format('g.value')} and not (known[g.key].kind = 'number' and {shown.format('g.value')} = 'integer')), g -> 'mistyped ' || g.key)"""
    unknown = "transform(filter(map_entries(given), g -> not map_contains_key(known, g.key)), g -> 'unknown ' || g.key)"
    flags = F.array(
        F.when(F.col("given").isNull(), "arguments are no object"),
        F.when(F.col("known").isNull(), "unknown tool"),
        F.when(F.col("answers").isNull(), "no result"),
        F.when(F.col("answers") > 1, "several results"),
        F.when(F.col("call_id").isNotNull() & F.col("step").isNull(), "circle of calls"),
    )
    lists = [F.coalesce(F.expr(x), F.array().cast("array<string>")) for x in (missing, wrong, unknown)]
    problems = F.array_sort(F.filter(F.concat(flags, *lists), lambda x: x.isNotNull()))
    message = F.to_json(F.struct("arguments", "call_id", "result", "tool"), {"ignoreNullFields": "false"})
    message = F.regexp_replace(message, WHOLE_NUMBER, "$1$2")
    return rows.select("conv_id", "call_id", "step", "tool", problems.alias("problems"), message.alias("message"))
