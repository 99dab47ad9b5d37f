"""Parse JSON once per row and extract its fields. Expressions are SQL strings so they can also be used in views."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

_SEALED, _DOCUMENT = "_sealed", "_document"

# `from_json` options that accept only standard JSON, with no depth or size limits.
_UNLIMITED_JSON_OPTIONS = """map(
    'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647', 'maxStringLen', '2147483647',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def build_parsing_steps(text_column: str, paths: Sequence[str] = ()) -> list[str]:
    """Return the column expressions to add, in order, before selecting this module's other expressions.

    Spark's parser stops after the first JSON value and ignores trailing content. The text is therefore
    parsed as the first element of an array, followed by its hash as a sentinel: the hash is the second
    element only if the text is exactly one value. The explode stops filter pushdown from repeating the parse.

    That parser also rejects duplicate keys, very long numbers and very deep nesting. Only rejected documents
    are reparsed, and only for the dotted `paths`, so unrelated fields cannot invalidate the requested ones.
    """
    sentinel = f"xxhash64({text_column})"
    fallback = _extract_partial_document(text_column, paths) if paths else "NULL"
    validated = f"if(try_variant_get({_SEALED}, '$[1]', 'bigint') = {sentinel}, {_SEALED}, {fallback})"
    return [
        f"try_parse_json(concat('[', {text_column}, ',', string({sentinel}), ']')) AS {_SEALED}",
        f"explode(array({validated})) AS {_DOCUMENT}",
    ]


def with_document(
    df: DataFrame, text_column: str, paths: Sequence[str] = ()
) -> DataFrame:
    """Add the parsed JSON columns defined by `build_parsing_steps`."""
    return reduce(
        lambda acc, step: acc.selectExpr("*", step),
        build_parsing_steps(text_column, paths),
        df,
    )


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _nest(leaves: dict[str, str], build_struct: Callable[[dict[str, str]], str]) -> str:
    """Build nested structs from a mapping of dotted paths to leaf types or expressions."""
    fields = {}
    for name in dict.fromkeys(path.split(".")[0] for path in leaves):
        nested = {
            path.removeprefix(f"{name}."): leaf
            for path, leaf in leaves.items()
            if path.startswith(f"{name}.")
        }
        fields[name] = _nest(nested, build_struct) if nested else leaves[name]
    return build_struct(fields)


def _extract_partial_document(text: str, paths: Sequence[str]) -> str:
    """Return SQL that extracts `paths` into a document if the text is one JSON object. Other fields are skipped."""

    def check_sentinel(prefix: str, suffix: str) -> str:
        wrapped = f"""concat('{{"skipped":{prefix}', {text}, '{suffix},"seal":', string(xxhash64({text})), '}}')"""
        return f"from_json({wrapped}, 'seal bigint', {_UNLIMITED_JSON_OPTIONS}).seal = xxhash64({text})"

    def to_struct_type(fields: dict[str, str]) -> str:
        return (
            "struct<"
            + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
            + ">"
        )

    def to_named_struct(fields: dict[str, str]) -> str:
        return (
            "named_struct("
            + ", ".join(f"'{name}', {value}" for name, value in fields.items())
            + ")"
        )

    def extract_strings(json: str) -> str:
        parsed = f"from_json({json}, '{_nest(dict.fromkeys(paths, 'string'), to_struct_type)}', {_UNLIMITED_JSON_OPTIONS})"
        return _let(
            "found",
            parsed,
            "array(" + ", ".join(f"found.{path}" for path in paths) + ")",
        )

    # Values are extracted as text. To identify JSON strings, blank all string values and check which come back empty.
    blanked = rf"""regexp_replace({text}, r'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}', '$1""')"""
    to_variant = "(sent, bare) -> coalesce(from_json(if(bare != '', sent, NULL), 'variant'), CAST(sent AS variant))"
    document = _nest(
        {path: f"leaves[{index}]" for index, path in enumerate(paths)}, to_named_struct
    )
    rebuilt = _let(
        "leaves",
        f"zip_with({extract_strings(text)}, {extract_strings(blanked)}, {to_variant})",
        f"to_variant_object(array({document}))",
    )
    # Only a single JSON value is valid both as an object field and as an array element.
    return rf"CASE WHEN {text} RLIKE r'\A\s*\{{' AND {check_sentinel('', '')} AND {check_sentinel('[', ']')} THEN {rebuilt} END"


def is_parsed() -> str:
    """Return SQL checking that parsing succeeded. Without `paths`, this implies one JSON value with unique keys."""
    return f"{_DOCUMENT} IS NOT NULL"


def is_object() -> str:
    """Return SQL checking that the text is a valid JSON object, the only JSON type with fields."""
    return f"try_variant_get({_DOCUMENT}, '$[0]', 'struct<_: string>') IS NOT NULL"


def _member(path: str, data_type: str) -> str:
    return f"try_variant_get({_DOCUMENT}, '$[0].{path}', '{data_type}')"


def kind(path: str) -> str:
    """Return SQL for the Spark type name of the value at `path`, such as `STRING`; null if it is missing."""
    return f"schema_of_variant({_member(path, 'variant')})"


def raw_text(path: str) -> str:
    """Return SQL for the value at a dotted, case-sensitive path as a string; null if missing or JSON null.

    Numbers are normalized, so trailing zeros after the decimal point are lost.
    """
    return _member(path, "string")


def text(path: str) -> str:
    """Return SQL for the string or integer at `path` as a string; null for any other type."""
    return rf"CASE WHEN {kind(path)} RLIKE r'^(STRING|BIGINT|DECIMAL\(\d+,0\))$' THEN {raw_text(path)} END"


def text_list(path: str) -> str:
    """Return SQL for the string array at `path`, preserving order, duplicates and nulls; null for non-arrays."""
    return _member(path, "array<string>")
