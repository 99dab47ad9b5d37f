"""Iterate over JSON values without deserializing them, avoiding depth and length limits."""

import json
import re
from collections.abc import Iterator

# JSON's grammar for strings and numbers.
STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?![\d.eE+-])"

_TOKEN_PATTERN = re.compile(
    rf"(?P<name>{STRING_PATTERN})[ \t\n\r]*+:|(?P<string>{STRING_PATTERN})|(?P<number>{NUMBER_PATTERN})|(?P<boolean>true|false)|(?P<null>null)"
    r"|(?P<object>\{)|(?P<end_object>\})|(?P<array>\[)|(?P<end_array>\])|(?P<comma>,)|(?P<other>[^ \t\n\r])",
    re.ASCII,
)
_VALUE_TYPES = {"string", "number", "boolean", "null", "object", "array"}


def iter_json_values(
    text: str, *, unique_names: bool = False
) -> Iterator[tuple[list[str | None], str, slice]]:
    """Yield each value's path, type and span, innermost first. Raise ValueError unless `text` is one JSON value.

    A path has one entry per level: an object key, or None for an array element. Every yield reuses the same list.
    """
    path, stack, expected = [], [], _VALUE_TYPES
    for token in _TOKEN_PATTERN.finditer(text):
        kind, start = token.lastgroup, token.start()
        if kind not in expected:
            raise ValueError(f"Unexpected {kind} at character {start}.")
        if kind == "name":
            path[-1], (_, _, seen_keys) = json.loads(token["name"]), stack[-1]
            if unique_names and path[-1] in seen_keys:
                raise ValueError(f"Repeated name at character {start}.")
            seen_keys.add(path[-1])
            expected = _VALUE_TYPES
        elif kind == "comma":
            expected = {"name"} if stack[-1][0] == "object" else _VALUE_TYPES
        elif kind in ("object", "array"):
            stack.append((kind, start, set()))
            path.append(None)
            expected = (
                {"name", "end_object"}
                if kind == "object"
                else _VALUE_TYPES | {"end_array"}
            )
        else:
            if kind.startswith("end_"):
                kind, start, _ = stack.pop()
                path.pop()
            yield path, kind, slice(start, token.end())
            expected = {"comma", f"end_{stack[-1][0]}"} if stack else set()
    if expected:
        raise ValueError("The text ends too early.")


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON can escape but UTF-8 cannot encode, with question marks."""
    return text.encode(errors="replace").decode()
