"""Strict parsing of untrusted JSON with Spark's built-in functions.

``from_json`` alone is too permissive for a gateway or a relay: it ignores trailing text after the first
value, and cannot distinguish ``0`` from ``"0"`` or a null from a missing key. The expressions here accept
exactly one valid JSON value. They return fields as *tokens*: the compact JSON text of a value,
which preserves its type and can be forwarded unchanged. A field's token is extracted from the source text, so
numbers keep their full precision and unpaired surrogates stay escaped. Duplicate keys resolve to the last value.

Most messages are flat objects without escapes. A regex fast path handles those several times
faster than the JSON parser, which is used as the fallback.
"""

import json
import re
import secrets
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_TYPES = {"string": _PLAIN_STRING, "number": "[1-9][0-9]{0,17}+", "null": "null"}
_PLAIN_VALUE = f"(?:{'|'.join(_PLAIN_TYPES.values())})"
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: ?{_PLAIN_VALUE}"
_PLAIN_OBJECT = rf"\{{{_PLAIN_MEMBER}(?:, ?{_PLAIN_MEMBER})*+\}}"
_PLAIN_ARRAY = rf"^\[{_PLAIN_OBJECT}(?:, ?{_PLAIN_OBJECT})*+\]\z"
_LEXEME = r'"(?:[^"\\]++|\\.)*+"|[\w.+-]++|\S'
_COMPLETE_ESCAPE = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\[^u]"
_ANY_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Patterns for a number parsed as a double, the text preceding the next one, and a cheap pre-check for any.
_FLOAT_LITERAL = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
)
_BEFORE_FLOAT_LITERAL = (
    rf'(?:"(?:[^"\\]++|\\.)*+"|(?!{_FLOAT_LITERAL})[\w.+-]++|[^"\w.+-])*+'
)
_FLOAT_LITERAL_ENDING = r"[.eE+-]\d++\s*+[,}\]]"

# Randomly generated, like a multipart boundary, so that senders cannot guess or forge it.
_SENTINEL = f"end_{secrets.token_hex(8)}"
_END_MARKER = f'{{"{_SENTINEL}":"."}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Tokens treated as missing in a required field.
_FALSY_TOKENS = ("null", "false", '""')
_ZERO = r"^-?0(?:\.0++)?(?:[eE][+-]?\d++)?\z"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Return whether the first non-whitespace character is ``bracket``."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def _parse_items(
    text: Column, item_type: str, lone: Column, allow_mismatch: Column | None = None
) -> Column:
    """Parse ``text`` as an array of items, or as a single item where ``lone`` is true; null if invalid.

    An end marker is appended before parsing, and appears at the expected position only if the text was
    exactly one complete value. Where ``allow_mismatch`` is true, a type mismatch only nulls the affected field.
    """
    array_text = F.when(lone, _wrap_in_brackets(text)).otherwise(text)
    document = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), array_text, F.lit(f",[{_END_MARKER}]]}}")
    )

    def extract_valid_items(parsed: Column) -> Column:
        arrays = parsed[_SENTINEL]
        items = F.get(arrays, 0)
        marker = F.get(F.get(arrays, 1), 0)
        has_end_marker = (
            marker == _END_MARKER
            if item_type == "string"
            else marker[_SENTINEL].isNotNull()
        )
        is_valid = (
            parsed["fault"].isNull()
            if allow_mismatch is None
            else parsed["fault"].isNull() | allow_mismatch
        )
        return F.when(
            (F.size(arrays) == 2)
            & has_end_marker
            & (~lone | (F.size(items) == 1))
            & is_valid,
            items,
        )

    schema = f"{_SENTINEL} array<array<{item_type}>>, fault string"
    return _bind_once(
        F.from_json(document, schema, _STRICT_JSON_OPTIONS), extract_valid_items
    )


def _struct_type(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{n}`: {t}" for n, t in {**fields, _SENTINEL: "string"}.items())
        + ">"
    )


def _prefix_strings(text: Column) -> Column:
    """Prefix every key and string with ``s`` so that a value's JSON type is still identifiable when parsed as text."""
    return F.regexp_replace(text, _ANY_STRING, '"s$1')


def _quote_floats(text: Column) -> Column:
    """Wrap float literals in sentinel-delimited strings to preserve them verbatim without affecting JSON validity."""
    quoted = F.regexp_replace(
        text,
        rf"\G({_BEFORE_FLOAT_LITERAL})({_FLOAT_LITERAL})",
        f'$1"{_SENTINEL}<$2>{_SENTINEL}"',
    )
    return F.when(text.rlike(_FLOAT_LITERAL_ENDING), quoted).otherwise(text)


def _unquote_floats(value: Column) -> Column:
    return F.regexp_replace(value, f'"?{_SENTINEL}<|>{_SENTINEL}"?', "")


def _to_token(value: Column, marked: Column) -> Column:
    quoted = F.to_json(value.cast("variant"))
    return F.when(marked.startswith("s"), quoted).otherwise(
        F.coalesce(value, F.lit("null"))
    )


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8; null if they are invalid."""
    column = F.col(payload) if isinstance(payload, str) else payload
    return F.try_validate_utf8(column.cast("string"))


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type. Never null."""
    is_parseable = _parse_items(text, "string", lone=F.lit(True)).isNotNull()
    return text.isNotNull() & (text.rlike(rf"^{_PLAIN_OBJECT}\z") | is_parseable)


def _flat_object_pattern(value_patterns: Mapping[str, str]) -> str:
    """Build a regex matching a flat object with exactly the given keys and value patterns, in order."""
    return (
        r"^\{"
        + ", ?".join(
            f'"{re.escape(name)}": ?{pattern}'
            for name, pattern in value_patterns.items()
        )
        + r"\}\z"
    )


def extract_object_tokens(text: Column, field_names: Sequence[str]) -> Column:
    """Extract an array of tokens for ``field_names``, with null for missing keys; null if not an object."""
    return F.coalesce(
        _extract_tokens_by_layout(text, field_names),
        _extract_tokens_by_lexemes(text, field_names),
    )


def _extract_tokens_by_layout(text: Column, field_names: Sequence[str]) -> Column:
    """Extract tokens in a single regex pass from an object in the expected layout; null for any other text."""
    layout_pattern = _flat_object_pattern(
        dict.fromkeys(field_names, f"({_PLAIN_VALUE})")
    )
    replacement = "\n".join(f"${group}" for group in range(1, len(field_names) + 1))
    token_lines = F.regexp_replace(text, rf"{layout_pattern}|^(?s:.*+)", replacement)
    return F.split(F.nullif(token_lines, F.lit("\n" * (len(field_names) - 1))), "\n")


def _extract_tokens_by_lexemes(text: Column, field_names: Sequence[str]) -> Column:
    """Extract tokens from any object. The JSON parser only validates the object, as it would round numbers."""

    def extract_tokens(lexemes: Column) -> Column:
        def span_to_token(span: Column) -> Column:
            return F.array_join(
                F.slice(lexemes, F.get(span, 0) + 1, F.get(span, 1)), ""
            )

        return F.transform(_find_value_spans(lexemes, field_names), span_to_token)

    is_object = F.get(
        _parse_items(text, _struct_type({}), lone=F.lit(True)), 0
    ).isNotNull()
    return F.when(
        is_object,
        _bind_once(
            F.transform(
                F.regexp_extract_all(text, F.lit(_LEXEME), 0), _normalize_escapes
            ),
            extract_tokens,
        ),
    )


def _normalize_escapes(lexeme: Column) -> Column:
    """Remove redundant escapes from a string unless it contains an unpaired surrogate, which must stay escaped."""
    has_unpaired_surrogate = F.regexp_replace(lexeme, _COMPLETE_ESCAPE, "").rlike(
        r"(?i)\\ud[89a-f]"
    )
    return F.when(
        lexeme.contains("\\") & ~has_unpaired_surrogate, F.to_json(F.parse_json(lexeme))
    ).otherwise(lexeme)


def _find_value_spans(lexemes: Column, field_names: Sequence[str]) -> Column:
    """Return the ``[start, length]`` lexeme span of each field's last value, with null for missing keys."""
    keys = F.lit([json.dumps(name, ensure_ascii=False) for name in field_names])

    def build_state(depth: Column, key_index: Column, spans: Column) -> Column:
        return F.struct(
            depth.alias("depth"), key_index.alias("key_at"), spans.alias("spans")
        )

    def update_state(state: Column, index: Column) -> Column:
        lexeme = F.get(lexemes, index)
        depth = state["depth"]
        key_index = state["key_at"]
        span = F.array(key_index + 2, index - key_index - 2)
        updated_spans = F.zip_with(
            keys,
            state["spans"],
            lambda key, prev_span: F.when(key == lexemes[key_index], span).otherwise(
                prev_span
            ),
        )
        depth_delta = (
            F.when(lexeme.isin("{", "["), 1)
            .when(lexeme.isin("}", "]"), -1)
            .otherwise(0)
        )
        state_after_member = F.when(
            (depth == 1) & lexeme.isin(",", "}"),
            build_state(depth, index + 1, updated_spans),
        )
        return state_after_member.otherwise(
            build_state(depth + depth_delta, key_index, state["spans"])
        )

    initial_state = build_state(F.lit(0), F.lit(1), F.array().cast("array<array<int>>"))
    return F.aggregate(
        F.sequence(F.lit(0), F.size(lexemes) - 1), initial_state, update_state
    )["spans"]


def array_tokens(text: Column) -> Column:
    """Extract the token of each array element; null if ``text`` is not an array."""
    values = _parse_items(text, "string", lone=F.lit(False))
    prefixed_values = F.from_json(_prefix_strings(text), "array<string>")
    return F.when(
        text.rlike(_PLAIN_ARRAY), F.regexp_extract_all(text, F.lit(_PLAIN_OBJECT), 0)
    ).when(
        starts_with_bracket(text, "["), F.zip_with(values, prefixed_values, _to_token)
    )


def parse_records(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse a single object, or an array of only objects and nulls, into an array of structs; otherwise null.

    ``fields`` maps names to ``string`` or an integer type. A string field accepts any value, keeping
    non-strings as JSON text with numbers preserved verbatim; an integer field is null if the value
    does not fit its type. The structs include an extra internal field, so select fields by name.
    """
    can_mismatch = set(fields.values()) != {"string"}

    def restore_floats(record: Column) -> Column:
        string_fields = {
            name: _unquote_floats(record[name])
            for name, data_type in fields.items()
            if data_type == "string"
        }
        for name, value in string_fields.items():
            record = record.withField(name, value)
        return record

    def parse_document(document: Column) -> Column:
        is_single_object = starts_with_bracket(document, "{")
        allow_mismatch = (
            _parse_items(document, _struct_type({}), is_single_object).isNotNull()
            if can_mismatch
            else None
        )
        records = _parse_items(
            document, _struct_type(fields), is_single_object, allow_mismatch
        )
        has_quoted_floats = document.contains(_SENTINEL)
        return _bind_once(
            records,
            lambda items: F.when(
                has_quoted_floats, F.transform(items, restore_floats)
            ).otherwise(items),
        )

    return _bind_once(_bind_once(text, _quote_floats), parse_document)


def infer_key_types(
    text: Column, expected_types: Mapping[str, str] | None = None
) -> Column:
    """Return a ``struct(field, json_type)`` for each top-level key; null if ``text`` is not an object.

    ``expected_types`` maps the keys of a typical object to their JSON types. It only enables a fast path.
    """

    def infer_field_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "[", "array")
            .when(first_char == "{", "object")
            .otherwise("number")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            json_type.alias("json_type"),
        )

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("at"), entry["value"].alias("value")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                F.get(sorted_entries, index + 1)["key"]
            ),
        )

    members = F.get(
        _parse_items(_prefix_strings(text), "map<string,string>", lone=F.lit(True)), 0
    )
    inferred_fields = F.transform(
        _bind_once(
            F.sort_array(F.transform(F.map_entries(members), add_index)),
            keep_last_per_key,
        ),
        infer_field_type,
    )
    if not expected_types:
        return inferred_fields
    expected_fields = [
        F.struct(F.lit(name).alias("field"), F.lit(type_name).alias("json_type"))
        for name, type_name in expected_types.items()
    ]
    layout_pattern = _flat_object_pattern(
        {name: _PLAIN_TYPES[type_name] for name, type_name in expected_types.items()}
    )
    return F.when(text.rlike(layout_pattern), F.array(*expected_fields)).otherwise(
        inferred_fields
    )


def as_string(token: Column) -> Column:
    """Decode a string token; null for any other type."""
    unquoted = F.substr(token, F.lit(2), F.length(token) - 2)
    decoded = F.when(
        token.contains("\\"), F.parse_json(token).cast("string")
    ).otherwise(unquoted)
    return F.when(token.startswith('"'), decoded)


def as_text(token: Column) -> Column:
    """Decode a string token, or return the JSON text of any other type."""
    return F.coalesce(as_string(token), token)


def as_integer(token: Column) -> Column:
    """Cast an integer token to ``bigint``; null on overflow or for non-integers such as ``"7"`` and ``7.0``."""
    return token.try_cast("bigint")


def is_truthy(token: Column) -> Column:
    """Return whether a field is present and not null, false, zero or the empty string. Never null."""
    return (
        token.isNotNull()
        & ~token.isin(*_FALSY_TOKENS)
        & (token.startswith('"') | ~token.rlike(_ZERO))
    )


def build_json_object(tokens: Column, field_names: Sequence[str]) -> Column:
    """Build a JSON object from ``field_names`` and the corresponding values in the ``tokens`` array."""
    parts = []
    for index, name in enumerate(field_names):
        parts += [F.lit(f'{"," if index else "{"}"{name}":'), tokens[index]]
    return F.concat(*parts, F.lit("}"))
