"""Strict JSON parsing, typed access to variants and flattening of schemaless documents."""

from __future__ import annotations

import re
import secrets

from changewake.functions.text import is_in
from changewake.schemas import Columns, to_ddl

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damage')"
)

# Both sentinels are random per process and never persisted, so they cannot collide with input.
_END_SENTINEL = secrets.token_hex(8)
_NUMBER_SENTINEL = secrets.token_hex(8)

# Extended JSON wrapper keys for object IDs and dates.
_WRAPPER_KEYS = ("$oid", "$date")

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"

# Matches from the end of the previous match through the next numeric value, skipping strings.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)({_NUMBER_PATTERN})(?!\s*:)'
)


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_value(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``; return null unless the input is exactly one such value.

    Spark stops parsing after the first value and would accept ``{"a": 1} junk``. To reject trailing
    content, the input is wrapped in an object where the end sentinel must directly follow it.
    """
    wrapped = (
        f"""concat('{{"frame":{{"value":', {text}, ',"{_END_SENTINEL}":null}}}}')"""
    )
    parsed = f"from_json({wrapped}, 'frame map<string, {data_type}>, damage string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"parsed.damage IS NULL AND map_keys(parsed.frame) = array('value', '{_END_SENTINEL}')"
    return let("parsed", parsed, f"if({is_valid}, parsed.frame['value'], NULL)")


def parse_object(text: str, fields: Columns) -> str:
    """Parse JSON as a struct of ``fields``; return null unless the input is exactly one object."""
    parsed = parse_value(
        preserve_number_literals(text, fields), f"struct<{to_ddl(fields)}>"
    )
    if "string" not in fields.values():
        return parsed
    restored_fields = ", ".join(
        f"'{name}', {restore_number_literals(f'sent.{name}') if data_type == 'string' else f'sent.{name}'}"
        for name, data_type in fields.items()
    )
    return let(
        "sent", parsed, f"if(sent IS NULL, NULL, named_struct({restored_fields}))"
    )


def parse_document(text: str) -> str:
    """Parse JSON as a map of variants; return null unless the input is exactly one object.

    Variants would reformat or round numbers, so numbers are encoded as tagged strings that
    `restore_number_literals` decodes.
    """
    tagged = f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_NUMBER_SENTINEL}$2"')"""
    return variant_to_map(parse_value(tagged, "variant"))


def preserve_number_literals(text: str, fields: Columns) -> str:
    """Encode JSON numbers in string fields as tagged strings for `restore_number_literals`.

    Spark would otherwise turn ``1.50`` into ``1.5``. Field names may contain Unicode escapes.
    """
    name_pattern = "|".join(
        "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        for name, data_type in fields.items()
        if data_type == "string"
    )
    pattern = rf'("(?=[^"]++"\s*:\s*(?:-|\d++[.eE]))(?:{name_pattern})"\s*:\s*)({_NUMBER_PATTERN})'
    return (
        f"""regexp_replace({text}, r'{pattern}', '$1"{_NUMBER_SENTINEL}$2"')"""
        if name_pattern
        else text
    )


def restore_number_literals(text: str) -> str:
    """Restore tagged numbers to their original literals, whether standalone or nested in JSON."""
    restored = f"""regexp_replace({text}, '"?{_NUMBER_SENTINEL}([^"]*)"?', '$1')"""
    return f"if(contains({text}, '{_NUMBER_SENTINEL}'), {restored}, {text})"


def with_variant_numbers(fields: Columns) -> Columns:
    """Return the schema with numeric fields as variants, for type validation after parsing."""
    return {
        name: "string" if data_type == "string" else "variant"
        for name, data_type in fields.items()
    }


def has_type(variant: str, data_type: str) -> str:
    """Check a variant's type (``STRING``, ``BIGINT`` or ``OBJECT``); return null if missing."""
    return f"startswith(schema_of_variant({variant}), '{data_type}')"


def is_mistyped(variant: str, data_type: str) -> str:
    """Check whether a variant is incompatible with a numeric column of type ``data_type``.

    Quoted numbers are rejected, as is ``7.0`` for an integer. Missing values and nulls are allowed.
    """
    actual_type = f"substring_index(schema_of_variant({variant}), '(', 1)"
    if data_type == "double":
        is_compatible = f"{actual_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    elif data_type == "int":
        is_compatible = (
            f"{actual_type} = 'BIGINT' AND try_cast({variant} AS int) IS NOT NULL"
        )
    else:
        is_compatible = f"{actual_type} = 'BIGINT'"
    return f"({variant} IS NOT NULL AND NOT is_variant_null({variant}) AND NOT ({is_compatible}))"


def json_type(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return f"""
        CASE substring_index(schema_of_variant({variant}), '<', 1)
            WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END"""


def unwrap_date(variant: str, data_type: str = "variant") -> str:
    """Extract the value from a ``{"$date": ...}`` wrapper; return null for any other variant."""
    return f"""try_variant_get({variant}, '$["$date"]', '{data_type}')"""


def variant_to_map(variant: str) -> str:
    """Cast a variant to a map of variants; return null unless it is an object."""
    return f"try_cast({variant} AS map<string, variant>)"


def flatten_fields(document: str, max_depth: str) -> str:
    """Flatten the non-null leaves of a parsed document into a map of variants.

    Nested objects are flattened recursively, with keys joined by ``_``. ID and date wrappers are
    unwrapped, and arrays are left intact. On a key collision, the deepest value takes precedence.
    ``max_depth`` is any upper bound on the nesting depth, such as the document's brace count.
    """

    def build_nodes(parent: str, name: str, depth: str) -> str:
        return f"""
            transform(map_entries({parent}), member -> named_struct(
                'name', {name}, 'depth', {depth},
                'value', member.value, 'inside', {variant_to_map("member.value")}))"""

    is_wrapper = f"size(node.inside) = 1 AND {is_in('member.key', _WRAPPER_KEYS)}"
    children = build_nodes(
        "node.inside",
        name=f"if({is_wrapper}, node.name, concat(node.name, '_', member.key))",
        depth=f"if({is_wrapper}, node.depth, node.depth + 1)",
    )
    expanded_nodes = (
        f"flatten(transform(nodes, node -> coalesce({children}, array(node))))"
    )
    leaves = f"""
        aggregate(sequence(0, {max_depth}), {build_nodes(document, "member.key", "1")},
            (nodes, level) ->
                if(exists(nodes, node -> node.inside IS NOT NULL), {expanded_nodes}, nodes),
            nodes -> filter(nodes, node -> NOT is_variant_null(node.value)))"""
    sorted_leaves = f"array_sort({leaves}, (one, other) -> other.depth - one.depth)"
    deduped_entries = """
        transform(array_distinct(names), name ->
            struct(name, leaves[array_position(names, name) - 1].value))"""
    return let(
        "leaves",
        sorted_leaves,
        let("names", "leaves.name", f"map_from_entries({deduped_entries})"),
    )
