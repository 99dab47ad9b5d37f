"""Validate variant values against a JSON Schema using built-in Spark functions."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

# Maps each JSON type to a regex for the prefix of its Spark variant type name.
_TYPE_NAMES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def has_type(value: Column, json_type: str) -> Column:
    """Check whether a variant has the given JSON Schema type. Any number with no fractional part is an integer."""
    if json_type == "integer":
        return has_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.schema_of_variant(value).rlike(f"^(?:{_TYPE_NAMES[json_type]})")


def conforms_to_schema(value: Column, schema: Schema | bool) -> Column:
    """Recursively check a non-null variant against a schema. Raises `ValueError` for an unsupported keyword."""
    if isinstance(schema, bool):
        return F.lit(schema)
    conditions = (
        _satisfies_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    )
    return reduce(and_, conditions, F.lit(True))


def _satisfies_keyword(value: Column, keyword: str, schema: Schema) -> Column:
    constraint = schema[keyword]
    number = value.try_cast("double")
    text = value.try_cast("string")
    items = value.try_cast("array<variant>")
    members = value.try_cast("map<string, variant>")
    match keyword:
        case "type":
            return reduce(
                or_,
                (
                    has_type(value, name)
                    for name in (
                        [constraint] if isinstance(constraint, str) else constraint
                    )
                ),
            )
        case "enum":
            return F.to_json(value).isin(
                [
                    F.to_json(F.parse_json(F.lit(json.dumps(allowed))))
                    for allowed in constraint
                ]
            )
        case "minimum":
            json_type = "number"
            condition = number >= constraint
        case "maximum":
            json_type = "number"
            condition = number <= constraint
        case "minLength":
            json_type = "string"
            condition = F.length(text) >= constraint
        case "maxLength":
            json_type = "string"
            condition = F.length(text) <= constraint
        case "pattern":
            json_type = "string"
            condition = text.rlike(constraint)
        case "minItems":
            json_type = "array"
            condition = F.size(items) >= constraint
        case "maxItems":
            json_type = "array"
            condition = F.size(items) <= constraint
        case "items":
            json_type = "array"
            condition = F.forall(
                items, lambda item: conforms_to_schema(item, constraint)
            )
        case "required":
            json_type = "object"
            condition = reduce(
                and_,
                (F.map_contains_key(members, name) for name in constraint),
                F.lit(True),
            )
        case "properties":
            checks = (
                members[name].isNull() | conforms_to_schema(members[name], subschema)
                for name, subschema in constraint.items()
            )
            json_type = "object"
            condition = reduce(and_, checks, F.lit(True))
        case "additionalProperties":
            additional = F.map_filter(
                members, lambda name, _: ~name.isin(list(schema.get("properties", ())))
            )
            json_type = "object"
            condition = F.forall(
                F.map_values(additional),
                lambda member: conforms_to_schema(member, constraint),
            )
        case _:
            raise ValueError(f"The JSON Schema keyword {keyword!r} is not supported.")
    return F.when(has_type(value, json_type), condition).otherwise(True)
