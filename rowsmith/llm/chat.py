"""Convert logged tool-use conversations into canonical training transcripts.

Logs contain results in completion order, calls in arbitrary order, and inconsistently formatted
JSON. This module hash-joins calls and results by id, sorts calls topologically by their result
dependencies, places each result after its call, and validates arguments against the tool schemas.
Invalid messages are kept and annotated with their validation errors.

Every step operates per message or per call id, so a single conversation can span the whole table.
Everything runs in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.common.numbering import numbered
from rowsmith.llm.json_values import json_array, json_object, json_string
from rowsmith.llm.tool_calls import sort_topologically, parse_calls
from rowsmith.operators.skew import lookup_join
from rowsmith.runtime.scratch import Materializer, temporary_tables

ROLES = ("system", "user", "assistant", "tool")
_CALL_KEY = ["conv_id", "call_id"]


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Link, order, validate and serialise messages; ``tools`` maps names to their JSON Schemas.

    Messages have ``conv_id``, ``turn``, ``role`` and ``text``, plus optional ``tool_calls`` (a JSON
    array) and, for tool results, ``tool_call_id``. An argument ``{"$ref": id}`` references the
    result of another call. Other columns are ignored.

    Returns one row per message: ``conv_id``, zero-based ``position``, the logged ``turn``,
    ``role``, ``n_calls``, canonical ``json`` and sorted ``problems``. The error codes follow;
    call-level errors are prefixed with the call id:

    * ``unknown_role``, ``unreadable_calls``, ``calls_outside_assistant``
    * ``orphan_result``, ``duplicate_result``, ``result_before_call``
    * ``missing_id``, ``duplicate_id``, ``missing_result``, ``unknown_tool``, ``keyword:path``
    * ``unknown_reference``, ``forward_reference``, ``cyclic_reference``

    If calls or results share an id, the first of each are linked. Identical rows are deduplicated,
    distinct rows with the same turn are kept in a deterministic order, and null turns sort last.
    Null text is treated as empty and long text is never truncated. Rows with a null ``conv_id``
    are dropped, and empty input produces an empty result.
    """
    with temporary_tables(messages.sparkSession) as materialize:
        parsed = materialize(_parse_messages(messages, tools), "messages")
        calls = parsed.select(
            "conv_id", "place", F.posexplode("calls").alias("step", "call")
        )
        calls = calls.select("conv_id", "place", "step", "call.*")
        links = _join_calls_to_results(parsed, calls, materialize)
        serialized = materialize(
            _serialize_and_order(parsed, links, _collect_call_errors(calls, links)),
            "placed",
        )
        indexed = numbered(serialized, [F.col("conv_id"), F.col("order")], "position")
    conv_offsets = indexed.groupBy("conv_id").agg(
        F.min("position").alias("first_position")
    )
    return lookup_join(indexed, conv_offsets, ["conv_id"]).select(
        "conv_id",
        (F.col("position") - F.col("first_position")).alias("position"),
        *("turn", "role", "n_calls", "json", "problems"),
    )


def build_transcripts(linked: DataFrame, messages_per_part: int = 1000) -> DataFrame:
    """Aggregate the output of :func:`link_tool_calls` into ``{"messages": [...]}`` transcripts.

    Conversations are split into parts of at most ``messages_per_part`` messages to bound the row
    size. Returns ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``problems`` and
    ``json``.
    """
    part = F.call_function("div", F.col("position"), F.lit(messages_per_part))
    return (
        linked.groupBy("conv_id", part.alias("part"))
        .agg(
            F.count("*").alias("n_messages"),
            F.sum("n_calls").alias("n_calls"),
            F.sort_array(
                F.collect_list(F.struct("position", "json", "problems"))
            ).alias("said"),
        )
        .withColumn("problems", F.flatten("said.problems"))
        .withColumn("json", json_object(messages=json_array(F.col("said.json"))))
        .drop("said")
    )


def _collect_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Deduplicate messages, then add their sorted ``calls`` and the unique sort key ``place``."""

    def col_or_null(name: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast("string")

    normalized = messages.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").cast("long"),
        F.lower(F.trim("role")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        col_or_null("tool_calls").alias("tool_calls"),
        col_or_null("tool_call_id").alias("call_id"),
    )
    message_key = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).alias("turn"),
        F.md5(F.to_json(F.struct("role", "text", "tool_calls", "call_id"))).alias(
            "digest"
        ),
    )
    calls = sort_topologically(parse_calls(F.col("tool_calls"), tools))
    return normalized.distinct().withColumns({"place": message_key, "calls": calls})


def _join_calls_to_results(
    parsed: DataFrame, calls: DataFrame, materialize: Materializer
) -> DataFrame:
    """Left-join the first call for each id to the first result with that id.

    Both sides are reduced to one row per id first, so duplicate ids cannot skew the hash join.
    """
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(F.struct("place", "step", "name")).alias("call")
    )
    results = parsed.where(F.col("role") == "tool")
    first_results = results.groupBy(*_CALL_KEY).agg(F.min("place").alias("result"))
    linked = first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")
    return materialize(linked.where(F.col("call_id").isNotNull()), "links")


def _collect_call_errors(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate tool call validation errors per message."""
    is_first = (F.col("call.place") == F.col("place")) & (
        F.col("call.step") == F.col("step")
    )
    link_flags = _collect_flags(
        missing_id=F.col("call_id").isNull(),
        duplicate_id=~is_first,
        missing_result=is_first & F.col("result").isNull(),
    )
    call_errors = calls.join(links, _CALL_KEY, "left").select(
        "conv_id",
        "place",
        "call_id",
        F.explode(F.concat("problems", link_flags)).alias("problem"),
    )
    reference_flags = _collect_flags(
        unknown_reference=F.col("call").isNull(),
        forward_reference=F.col("call.place") > F.col("place"),
    )
    reference_errors = (
        calls.withColumnRenamed("call_id", "asker")
        .withColumn("call_id", F.explode("needs"))
        .join(links, _CALL_KEY, "left")
        .select("conv_id", "place", "asker", F.explode(reference_flags))
    )
    return (
        call_errors.union(reference_errors)
        .groupBy("conv_id", "place")
        .agg(
            F.collect_set(F.concat_ws(":", "call_id", "problem")).alias("call_problems")
        )
    )


def _serialize_and_order(
    parsed: DataFrame, links: DataFrame, call_errors: DataFrame
) -> DataFrame:
    """Serialise each message and add an ``order`` key that sorts results after their calls."""
    is_result = F.col("role").eqNullSafe("tool")
    is_result_with_id = is_result & F.col("call_id").isNotNull()
    with_links = (
        parsed.where(is_result_with_id)
        .join(links, _CALL_KEY, "left")
        .unionByName(parsed.where(~is_result_with_id), allowMissingColumns=True)
    )
    n_calls = F.coalesce(F.array_size("calls"), F.lit(0))
    message_errors = _collect_flags(
        unknown_role=~F.coalesce("role", F.lit("")).isin(*ROLES),
        unreadable_calls=F.col("calls").isNull()
        & ~F.trim("tool_calls").isin("", "null"),
        calls_outside_assistant=(n_calls > 0) & ~F.col("role").eqNullSafe("assistant"),
        orphan_result=is_result & F.col("call").isNull(),
        duplicate_result=F.col("result") != F.col("place"),
        result_before_call=F.col("place") < F.col("call.place"),
    )
    sort_key = F.struct(
        F.coalesce("call.place", "place").alias("behind"),
        F.coalesce("call.step", F.lit(-1)).alias("step"),
        "place",
    )
    errors = F.sort_array(
        F.concat(message_errors, F.coalesce("call_problems", F.array()))
    )
    return with_links.join(call_errors, ["conv_id", "place"], "left").select(
        *("conv_id", "turn", "role"),
        sort_key.alias("order"),
        n_calls.alias("n_calls"),
        _message_json(n_calls).alias("json"),
        errors.alias("problems"),
    )


def _message_json(n_calls: Column) -> Column:
    calls = F.transform(
        "calls",
        lambda call: json_object(
            id=json_string(call["call_id"]),
            name=json_string(call["name"]),
            arguments=call["arguments"],
        ),
    )
    return json_object(
        role=json_string(F.col("role")),
        content=json_string(F.col("text")),
        name=json_string(F.col("call.name")),
        tool_call_id=json_string(F.col("call_id")),
        tool_calls=F.when(n_calls > 0, json_array(calls)),
    )
