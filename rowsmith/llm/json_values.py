"""Canonical JSON serialization and JSON Schema validation as expressions on Spark's variant type."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.llm.common.arrays import let

# Matches the canonical JSON placeholder for another call's result: {"$ref": "<call id>"}.
_REFERENCE = r'\{"\$ref":("(?:[^"\\]|\\.)*+")\}'
# Patterns that identify each JSON type by the first character of its canonical form.
_TYPE_PATTERNS = {
    "object": r"\A\{",
    "array": r"\A\[",
    "string": r'\A"',
    "boolean": r"\A[tf]",
    "null": r"\An",
    "number": r"\A[-0-9]",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "items",
        "minItems",
        "maxItems",
        "properties",
        "required",
        "additionalProperties",
    ),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def canonical(value: Column) -> Column:
    """Serialize a variant to compact JSON with recursively sorted keys and no trailing zeros."""
    return F.to_json(value)


def json_string(text: Column) -> Column:
    """Quote and escape text as a JSON string, preserving nulls."""
    return F.to_json(text.cast("variant"))


def json_object(**members: Column) -> Column:
    """Build a JSON object from serialized members, sorting by key and omitting null members."""
    entries = (
        F.concat(F.lit(f"{json.dumps(key)}:"), members[key]) for key in sorted(members)
    )
    return F.concat(F.lit("{"), F.concat_ws(",", *entries), F.lit("}"))


def json_array(elements: Column) -> Column:
    """Build a JSON array from serialized elements."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def extract_references(canonical_json: Column) -> Column:
    """Return the distinct ids in ``$ref`` placeholders at any depth of a canonical JSON string."""
    quoted_ids = F.regexp_extract_all(
        F.coalesce(canonical_json, F.lit("")), F.lit(_REFERENCE), 1
    )
    return F.array_distinct(
        F.transform(quoted_ids, lambda text: F.parse_json(text).cast("string"))
    )


def has_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given JSON Schema type."""
    if json_type == "integer":
        return _cast_if_type(value, "number", "double") % 1 == 0
    return canonical(value).rlike(_TYPE_PATTERNS[json_type])


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against a JSON Schema, returning each violation as ``keyword:path``.

    Missing values and ``$ref`` placeholders always pass. A schema with unsupported keywords raises
    ``ValueError`` rather than being partially applied.
    """
    if unsupported := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"the schema of {path} uses {', '.join(sorted(unsupported))}: not supported"
        )

    def validate(bound: Column) -> Column:
        value_errors = [
            F.when(failed, f"{keyword}:{path}")
            for keyword, failed in _value_constraints(bound, schema)
        ]
        errors = [
            _compact_string_array(*value_errors),
            *_item_violations(bound, schema, path),
            *_property_violations(bound, schema, path),
        ]
        should_validate = ~canonical(bound).rlike(rf"\A{_REFERENCE}\z")
        return F.when(
            should_validate, F.flatten(F.array_compact(F.array(*errors)))
        ).otherwise(_compact_string_array())

    return F.array_distinct(let(value, validate))


def _compact_string_array(*cols: Column) -> Column:
    return F.array_compact(F.array(*cols).cast("array<string>"))


def _cast_if_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast a variant of ``json_type``. Other types become null, so type-specific rules skip them."""
    return F.when(has_type(value, json_type), F.try_variant_get(value, "$", spark_type))


def _value_constraints(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        type_matches = F.array_compact(
            F.array(*(has_type(value, name) for name in allowed_types))
        )
        yield "type", ~F.array_contains(type_matches, True)
    if "enum" in schema:
        allowed_values = (
            canonical(F.parse_json(F.lit(json.dumps(x)))) for x in schema["enum"]
        )
        yield "enum", ~canonical(value).isin(*allowed_values)
    text = _cast_if_type(value, "string", "string")
    if "pattern" in schema:
        yield "pattern", ~text.rlike(schema["pattern"])
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", _cast_if_type(value, "number", "double")),
        ("minLength", "maxLength", F.length(text)),
        (
            "minItems",
            "maxItems",
            F.array_size(_cast_if_type(value, "array", "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _item_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    if "items" in schema:
        items = _cast_if_type(value, "array", "array<variant>")
        yield F.flatten(
            F.transform(items, lambda x: violations(x, schema["items"], f"{path}[]"))
        )


def _property_violations(value: Column, schema: Mapping, path: str) -> Iterator[Column]:
    members = _cast_if_type(value, "object", "map<string, variant>")
    property_schemas = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield F.when(
            ~F.map_contains_key(members, name), F.lit([f"required:{path}.{name}"])
        )
    for name, member_schema in property_schemas.items():
        yield violations(
            F.try_element_at(members, F.lit(name)), member_schema, f"{path}.{name}"
        )

    additional_properties = F.map_filter(
        members, lambda name, _: ~name.isin(*property_schemas)
    )
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is False:
        prefix = F.lit(f"additionalProperties:{path}.")
        yield F.transform(
            F.map_keys(additional_properties), lambda name: F.concat(prefix, name)
        )
    elif additional_schema is not True:
        values = F.map_values(additional_properties)
        yield F.flatten(
            F.transform(values, lambda x: violations(x, additional_schema, f"{path}.*"))
        )
