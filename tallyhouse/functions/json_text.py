"""Strict parsing of JSON strings."""

import secrets
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.columns import to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Keep the last value of a duplicate key instead of failing to parse the object.
ALLOW_DUPLICATE_KEYS_CONFIG = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Regex patterns for string contents and numbers, following the JSON grammar.
_STRING_BODY_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-])"
)

# Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an array and
# followed by this sentinel, which parses as the second element only if there is no trailing content. The field name
# is random so that a producer cannot inject the sentinel and close the array early.
_SENTINEL_FIELD = f"_end_{secrets.token_hex(12)}"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'

# Two nested loops of this many iterations cover the Spark parser's maximum nesting depth of 1,000.
_LOOP_STEPS = 32


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a single valid JSON object with no trailing content."""
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_JSON}]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return text.rlike(r"\A\s*\{") & F.slice(elements, 2, 2).eqNullSafe(
        F.array(F.lit(_SENTINEL_JSON))
    )


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a single JSON object into a struct, or null if invalid. Fields with a type mismatch are null.

    ``fields`` maps each path to extract, such as ``visitor.id``, to its SQL type. Input that parses cleanly takes
    one pass. Only the rest is reparsed, to distinguish type mismatches from malformed JSON.
    """
    element_type = _build_struct_type({**fields, _SENTINEL_FIELD: "boolean"})

    def validate_and_unwrap(parsed: Column) -> Column:
        elements = parsed["_elements"]
        is_valid = (
            parsed["_flaw"].isNull()
            & (F.size(elements) == 2)
            & F.get(elements, 1)[_SENTINEL_FIELD]
        )
        partial_result = F.from_json(text, element_type, _STRICT_JSON_OPTIONS)
        return F.when(is_valid, F.get(elements, 0)).when(
            is_json_object(text), partial_result
        )

    wrapped = F.from_json(
        F.concat(F.lit('{"_elements":['), text, F.lit(f",{_SENTINEL_JSON}]}}")),
        f"_elements array<{element_type}>, _flaw string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_flaw"},
    )
    # Bind the parsed result to a lambda argument so it is evaluated once, however often it is referenced.
    return F.transform(F.array(wrapped), validate_and_unwrap)[0]


def json_shape(text: Column) -> Column:
    """Normalize JSON to its shape by replacing every string value with ``"0"`` and every number with ``0``.

    Inputs with the same keys and types have the same shape. Replacement stops at the first malformed string or
    number, so the shape is valid JSON if and only if the input is.
    """
    keys_and_punctuation = rf'(?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+'
    return F.regexp_replace(
        text,
        rf'\G({keys_and_punctuation})(?:("){_STRING_BODY_PATTERN}"|{_NUMBER_PATTERN})',
        r"$1$2\0$2",
    )


def extract_leaf_fields(text: Column) -> Column:
    """Return the distinct ``(field_path, json_type)`` pairs for a JSON object's leaves, at any depth.

    A leaf is any non-object value; arrays are not traversed. Each iteration flattens one level of nesting. Using
    two nested loops lets shallow objects short-circuit most iterations.
    """
    root = F.array(
        _build_field_struct(F.lit(None).cast("string"), F.try_parse_json(text))
    )
    leaves = _iterate_nested_objects(
        root, lambda fields: _iterate_nested_objects(fields, _flatten_one_level)
    )
    # Encode leaves as strings: Spark deduplicates strings by hashing, but structs by pairwise comparison.
    distinct_leaves = F.array_distinct(
        F.transform(leaves, lambda leaf: F.concat_ws(" ", leaf["type"], leaf["path"]))
    )
    pairs = F.transform(distinct_leaves, lambda leaf: F.split(leaf, " ", 2))
    return F.transform(
        pairs,
        lambda pair: F.struct(pair[1].alias("field_path"), pair[0].alias("json_type")),
    )


def _build_struct_type(fields: Mapping[str, str]) -> str:
    members: dict[str, dict[str, str]] = defaultdict(dict)
    for path, dtype in fields.items():
        name, _, subpath = path.partition(".")
        members[name][subpath] = dtype
    field_types = {
        name: subfields.get("") or _build_struct_type(subfields)
        for name, subfields in members.items()
    }
    return f"struct<{to_ddl(field_types)}>"


def _build_field_struct(path: Column, value: Column) -> Column:
    first_char = F.substring(F.to_json(value), 1, 1)
    type_by_first_char = F.expr(
        """map('{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
    )
    return F.struct(
        path.alias("path"),
        F.coalesce(
            F.try_element_at(type_by_first_char, first_char), F.lit("number")
        ).alias("type"),
        F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")).alias(
            "members"
        ),
    )


def _iterate_nested_objects(
    initial_fields: Column, step: Callable[[Column], Column]
) -> Column:
    def apply_step(fields: Column, _: Column) -> Column:
        return F.when(
            F.exists(fields, lambda field: field["members"].isNotNull()), step(fields)
        ).otherwise(fields)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_LOOP_STEPS)), initial_fields, apply_step
    )


def _flatten_one_level(fields: Column) -> Column:
    def expand_field(field: Column) -> Column:
        child_fields = F.transform(
            field["members"],
            lambda member: _build_field_struct(
                F.concat_ws(".", field["path"], member["key"]), member["value"]
            ),
        )
        return F.coalesce(child_fields, F.array(field))

    return F.flatten(F.transform(fields, expand_field))
