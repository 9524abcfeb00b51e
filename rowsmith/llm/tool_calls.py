"""Parsing, validation and dependency ordering of a message's tool calls."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let
from rowsmith.llm.json_values import canonical, has_type, extract_references, violations


def parse_calls(calls_json: Column, tools: Mapping[str, Mapping]) -> Column:
    """Parse a JSON array of tool calls, returning null for any other input.

    Each call has ``id``, ``name`` and ``arguments``. The last two may be nested under ``function``,
    and the arguments may be a JSON-encoded string. Each output struct has ``call_id``, ``name``,
    canonical ``arguments``, ``needs`` (dependency ids) and ``problems`` (violations of the tool's
    schema). Missing arguments default to an empty object; unparseable ones remain a string.
    """

    def parse(call: Column) -> Column:
        def get_field(name: str, data_type: str) -> Column:
            paths = (f"$.function.{name}", f"$.{name}")
            return F.coalesce(
                *(F.try_variant_get(call, path, data_type) for path in paths)
            )

        def build_struct(arguments: Column) -> Column:
            name = get_field("name", "string")
            checks = [
                F.when(name == tool, violations(arguments, s))
                for tool, s in tools.items()
            ]
            return F.struct(
                F.try_variant_get(call, "$.id", "string").alias("call_id"),
                name.alias("name"),
                canonical(arguments).alias("arguments"),
                extract_references(canonical(arguments)).alias("needs"),
                F.coalesce(*checks, F.lit(["unknown_tool"])).alias("problems"),
            )

        raw_args = get_field("arguments", "variant")
        parsed_args = F.when(
            has_type(raw_args, "string"), F.try_parse_json(raw_args.cast("string"))
        )
        return let(
            F.coalesce(parsed_args, raw_args, F.parse_json(F.lit("{}"))), build_struct
        )

    return F.transform(
        F.try_variant_get(F.try_parse_json(calls_json), "$", "array<variant>"), parse
    )


def sort_topologically(calls: Column) -> Column:
    """Sort parsed calls topologically using Kahn's algorithm.

    Each iteration emits all calls with no pending dependencies, in input order. Calls that are part
    of a cycle or depend on one come last, with ``cyclic_reference`` added to their ``problems``.
    """

    def make_state(sorted_calls: Column, pending: Column, is_stalled: Column) -> Column:
        return F.struct(
            sorted_calls.alias("placed"),
            pending.alias("waiting"),
            is_stalled.alias("stuck"),
        )

    def emit_ready_calls(state: Column, pending_ids: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(call["needs"], pending_ids)

        return let(
            F.filter(state["waiting"], lambda call: ~is_blocked(call)),
            lambda ready: make_state(
                F.concat(state["placed"], ready),
                F.filter(state["waiting"], is_blocked),
                F.size(ready) == 0,
            ),
        )

    def update_state(state: Column, _: Column) -> Column:
        pending_ids = F.array_compact(state["waiting"]["call_id"])
        next_state = let(pending_ids, lambda ids: emit_ready_calls(state, ids))
        return F.when(state["stuck"], state).otherwise(next_state)

    def mark_cyclic(call: Column) -> Column:
        return call.withField(
            "problems", F.array_append(call["problems"], "cyclic_reference")
        )

    return let(
        calls,
        lambda input_calls: F.aggregate(
            input_calls,
            make_state(
                F.slice(input_calls, 1, 0), input_calls, F.size(input_calls) == 0
            ),
            update_state,
            lambda state: F.concat(
                state["placed"], F.transform(state["waiting"], mark_cyclic)
            ),
        ),
    )
