"""Linking tool calls with their results in chat transcripts.

Every call is joined with the result that names its identifier, put in an order in
which it follows the call whose result it uses, validated against the schema of its
tool and written as canonical JSON: keys sorted, no blanks, numbers in one form.

A call may name one earlier call (``after``), so the calls of a conversation form
chains and trees. A call's ``step`` is its distance from the first call it depends
on, found by doubling: each round follows links twice as far, and a chain of a
million calls takes 20 rounds. Sorting a conversation by (``step``, ``turn``,
``call_id``) is a topological order. No conversation is ever gathered in one task.

All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.components import written
from linewise.session import reliable_checkpoint

# Parameter type in a tool's schema -> pattern of the types that a JSON value has.
TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
}


def call_steps(calls: DataFrame) -> DataFrame:
    """(``conv_id``, ``call_id``, ``step``) of unique calls with an ``after`` column.

    ``step`` is NULL for calls that depend on themselves through others. An
    ``after`` that names no call counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("step"))
    state, seen = written(
        calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("step") == 1, F.col("after")).alias("jump"),
                F.coalesce("step", F.lit(0)).cast("long").alias("step")), still_open=F.count("jump"))
    open_before = None
    # Every round closes some calls unless only circles are left.
    while seen["still_open"] and seen["still_open"] != open_before:
        open_before = seen["still_open"]
        ahead = state.select("conv_id", F.col("call_id").alias("jump"),
                             F.col("jump").alias("_next"), F.col("step").alias("_more"))
        moved = (state.where("jump IS NOT NULL").join(ahead, ["conv_id", "jump"], "left")
                 .select("conv_id", "call_id", F.col("_next").alias("jump"),
                         (F.col("step") + F.coalesce("_more", F.lit(0))).alias("step")))
        state, seen = written(state.where("jump IS NULL").select(*moved.columns).unionByName(moved),
                              still_open=F.count("jump"))
    return state.select("conv_id", "call_id", F.when(F.col("jump").isNull(), F.col("step")).alias("step"))


# A text, a number or anything else in JSON. Texts may hold any number of escapes, so
# their pattern never goes back.
TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def _one_form(json: Column) -> Column:
    """``json`` with whole numbers as plain digits: ``1e2`` and ``100.0`` become ``100``.

    Numbers of more than 38 digits stay as they are."""
    def number(token: Column) -> Column:
        value = token.try_cast("double")
        whole = F.when((value == F.rint(value)) & (F.abs(value) < 1e37),
                       value.try_cast("decimal(38,0)").cast("string"))
        return F.when(token.rlike(r"^-?[0-9]+\.0+$"), F.regexp_extract(token, "^[^.]+", 0)) \
            .when(token.rlike("^-?[0-9].*[eE]"), F.coalesce(whole, token)).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(TOKEN), F.lit(0)), number), "")


def _problems(arguments: str) -> Column:
    """What is wrong with ``arguments``, given the tool's ``_parameters``."""
    types = F.expr(f"transform_values(try_cast({arguments} AS MAP<STRING, VARIANT>), "
                   "(k, v) -> CASE "
                   # Whole numbers count as integers however they are written.
                   "WHEN schema_of_variant(v) LIKE 'DECIMAL%' AND v::STRING NOT RLIKE '[.].*[1-9]' "
                   "THEN 'BIGINT' "
                   "WHEN schema_of_variant(v) = 'DOUBLE' AND v::DOUBLE = rint(v::DOUBLE) "
                   "THEN 'BIGINT' ELSE schema_of_variant(v) END)")
    names = F.map_keys("_types")
    pattern = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    wrong = F.filter("_parameters", lambda p: F.array_contains(names, p["name"])
                     & ~F.regexp(F.col("_types")[p["name"]], pattern[p["type"]]))
    missing = F.filter("_parameters", lambda p: p["required"] & ~F.array_contains(names, p["name"]))
    unknown = F.array_except(names, F.transform("_parameters", lambda p: p["name"]))
    return types, F.concat(
        F.transform(missing, lambda p: F.concat(F.lit("missing "), p["name"])),
        F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k)),
        F.transform(wrong, lambda p: F.concat(p["name"], F.lit(" is not "), p["type"])))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result that is not linked with one.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON
    text) and ``after``; ``results`` has ``conv_id``, ``turn``, ``call_id`` and
    ``content``; ``schemas`` has a row per parameter: ``tool``, ``name``, ``type`` (of
    ``TYPES``) and ``required``. Columns beyond these are ignored.

    Returned are ``conv_id``, ``step``, ``turn``, ``call_id``, ``status`` (``answered``,
    ``unanswered`` or ``orphan`` result), ``problems`` (sorted; empty if valid) and
    ``json``. Arguments that are no JSON are kept there as text. Of the calls that share an identifier in a conversation, and of such
    results, the first by turn is linked; the others have the status ``repeated``.
    Calls and results without a conversation or identifier have ``no identifier``.
    Rows of these two statuses have no step.
    """
    keys = ["conv_id", "call_id"]

    def split(rows: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
        """The rows to link, one per identifier, and all others with their status."""
        rows = reliable_checkpoint(rows.select(*keys, "turn", *columns,
                                               F.monotonically_increasing_id().alias("_row")))
        first = reliable_checkpoint(
            rows.dropna(subset=keys).groupBy(*keys)
            .agg(F.min(F.struct("turn", *columns, "_row")).alias("_r")).select(*keys, "_r.*"))
        named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
        others = (rows.join(first.select("_row"), "_row", "left_anti")
                  .withColumn("_apart", F.when(named, "repeated").otherwise("no identifier")))
        return first.drop("_row"), others.drop("_row")

    calls, other_calls = split(calls, ["name", "arguments", "after"])
    answers, other_answers = [rows.withColumnRenamed("turn", "_answered")
                              for rows in split(results, ["content"])]
    tools = schemas.groupBy(F.col("tool").alias("name")).agg(
        F.sort_array(F.collect_set(F.struct(schemas["name"], "type", "required")))
        .alias("_parameters"))
    linked = (calls.withColumn("_call", F.lit(True))
              .join(call_steps(calls), keys, "left")
              .join(answers, keys, "full")
              .unionByName(other_calls.withColumn("_call", F.lit(True)), allowMissingColumns=True)
              .unionByName(other_answers, allowMissingColumns=True)
              .join(tools, "name", "left")
              .withColumn("_value", F.try_parse_json("arguments")))
    types, problems = _problems("_value")
    is_call = F.col("_call").isNotNull()
    problems = (F.when(~is_call, F.array(F.lit("no call")))
                .when(F.col("_parameters").isNull(), F.array(F.lit("unknown tool")))
                .when(F.col("_types").isNull(), F.array(F.lit("arguments are not a JSON object")))
                .otherwise(F.sort_array(problems)))
    circle = F.when(is_call & F.col("step").isNull() & F.col("_apart").isNull(),
                    F.array(F.lit("circular order")))
    # Fields in alphabetical order; objects inside the arguments are sorted by parsing.
    arguments = F.coalesce("_value", F.col("arguments").cast("variant"))
    text = F.to_json(F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"),
                              "name", F.col("content").alias("result")))
    return linked.withColumn("_types", types).select(
        "conv_id", "step", F.coalesce("turn", "_answered").alias("turn"), "call_id",
        F.when(F.col("_apart").isNotNull(), F.col("_apart"))
        .when(~is_call, "orphan").when(F.col("_answered").isNull(), "unanswered")
        .otherwise("answered").alias("status"),
        F.concat(problems, F.coalesce(circle, F.array().cast("array<string>"))).alias("problems"),
        _one_form(text).alias("json"))
