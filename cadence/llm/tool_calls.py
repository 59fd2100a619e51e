"""Tool calls of chat transcripts: linked, ordered, validated and written as canonical JSON.

All steps are joins and SQL expressions.  Calls and results are joined by identifier.  A call
whose arguments refer to the result of another call comes after it.  Arguments are checked
against the tools' parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import stored

KEY = ["conv_id", "call_id"]
# JSON types of parameters, and what Spark calls a value of each.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def _steps(calls: DataFrame, reference: str) -> DataFrame:
    """Topological levels: 0 for calls that need no other, else one more than the last they need."""
    spark = calls.sparkSession
    needs = (calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(reference), F.lit(1)))).alias("needed"))
             .join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]))
    needs = stored(needs, spark, "call-needs")
    done = stored(calls.select(*KEY).join(needs, KEY, "left_anti").withColumn("step", F.lit(0)), spark, "call-steps")
    level = 0
    while True:
        level += 1
        open_calls = needs.join(done.select(*KEY), KEY, "left_anti")
        waiting = open_calls.join(done.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti")
        ready = stored(open_calls.select(*KEY).distinct().join(waiting, KEY, "left_anti").withColumn("step", F.lit(level)), spark, "call-steps")
        if ready.isEmpty():
            return done
        done = done.unionByName(ready)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, reference: str = r'"\$result:([^"]+)"') -> DataFrame:
    """One row per tool call, and per result without a call.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments`` (JSON object); ``results``
    has ``conv_id``, ``call_id`` and ``content``; ``tools`` has ``name``, ``parameter``, ``type`` (a JSON type) and
    ``required``.  An argument ``"$result:ID"`` stands for the result of call ID, of any type.  Returns
    ``conv_id``, ``step`` (order by it, then by turn; null in a cycle of references), ``turn``,
    ``call_id``, ``name``, ``problems`` (sorted; empty if the call is sound) and ``message``, JSON with sorted
    keys and no spaces.  Of repeated identifiers in a conversation the smallest row counts.
    Calls without an identifier are left out of linking and reported with ``no identifier``.
    """
    spark = calls.sparkSession
    calls = calls.select("conv_id", "call_id", "turn", "name", "arguments")
    nameless = calls.where("conv_id is null or call_id is null")
    calls = calls.groupBy(*KEY).agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select(*KEY, "c.*").dropna(subset=KEY)
    calls = stored(calls, spark, "calls")
    answers = results.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct(F.coalesce("content", F.lit("")).alias("content"))).alias("r")).select(*KEY, "r.content")

    parsed = calls.withColumn("parsed", F.try_parse_json("arguments"))
    sound = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    given = (parsed.where(sound).select(*KEY, "name", "parsed").lateralJoin(spark.tvf.variant_explode(F.col("parsed").outer()))
             .select(*KEY, "name", F.col("key").alias("parameter"), F.schema_of_variant(F.col("value")).alias("kind"),
                     F.to_json(F.col("value")).rlike(f"^{reference}$").alias("refers")))
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])[F.col("type")]
    expected = calls.select(*KEY, "name").join(tools, "name").drop("name")
    checked = given.drop("name").join(expected, [*KEY, "parameter"], "full").select(*KEY, F.when(
        F.col("kind").isNull(), F.when(F.col("required"), F.concat(F.lit("missing "), "parameter"))).when(
        F.col("type").isNull(), F.concat(F.lit("unknown "), "parameter")).when(
        ~F.col("refers") & ~F.regexp_like("kind", F.concat(F.lit("^("), pattern, F.lit(")$"))), F.concat(F.lit("wrong type of "), "parameter")).alias("problem"))
    problems = checked.where("problem is not null").groupBy(*KEY).agg(F.collect_set("problem").alias("found"))

    known = tools.select("name").distinct().withColumn("known", F.lit(True))
    linked = (parsed.join(answers, KEY, "full").join(_steps(calls, reference), KEY, "left").join(problems, KEY, "left").join(known, "name", "left")
              .withColumn("called", F.col("turn").isNotNull() | F.col("name").isNotNull() | F.col("arguments").isNotNull()))
    bad = F.array_compact(F.array(
        F.when(~F.col("called"), "no call"), F.when(F.col("called") & F.col("content").isNull(), "no result"),
        F.when(F.col("called") & F.col("known").isNull(), "unknown tool"), F.when(F.col("called") & ~sound, "arguments are no object"),
        F.when(F.col("called") & F.col("step").isNull(), "cycle of references")))
    argument_problems = F.when(F.col("known"), F.coalesce("found", F.array().cast("array<string>"))).otherwise(F.array().cast("array<string>"))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select("conv_id", "step", "turn", "call_id", "name", F.array_sort(F.concat(bad, argument_problems)).alias("problems"),
                         message.alias("message")).unionByName(
        nameless.select("conv_id", F.lit(None).cast("int").alias("step"), "turn", "call_id", "name", F.array(F.lit("no identifier")).alias("problems"),
                        F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name")).alias("message")))
