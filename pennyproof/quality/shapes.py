"""Profile the fields and types in JSON payloads to detect schema drift."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyproof.functions.json_values import (
    NUMBER_PATTERN,
    STRING_PATTERN,
    replace_lone_surrogates,
    iter_json_values,
)


def _normalize_payload(payload_col: str) -> Column:
    """Replace string values with empty strings and numbers with 0, so payloads can be grouped by structure.

    Each match is anchored to the end of the previous one, so text inside a key is never treated as a value.
    Everything from the first malformed token onward is left unchanged.
    """
    masked = F.regexp_replace(
        payload_col,
        rf'\G((?:[^"]++|{STRING_PATTERN}(?=\s*+:))*+){STRING_PATTERN}',
        '$1""',
    )
    return F.regexp_replace(
        masked,
        rf'\G(?<before>(?:[^"\d-]++|{STRING_PATTERN})*+){NUMBER_PATTERN}',
        "${before}0",
    )


def _extract_paths_and_types(payload_col: str) -> Column:
    """Extract the distinct (path, type) pairs from a JSON payload, including nested fields."""
    result_type = pa.list_(
        pa.struct([("json_path", pa.string()), ("json_type", pa.string())])
    )

    def format_path(path: list[str | None]) -> str:
        return replace_lone_surrogates(
            "".join(["$", *["[]" if name is None else f".{name}" for name in path]])
        )

    def extract_fields(payload: str | None) -> list[tuple[str, str]]:
        try:
            return list(
                {
                    (format_path(path), json_type)
                    for path, json_type, _ in iter_json_values(payload or "")
                }
            )
        except ValueError:
            return [("$", "invalid")]

    @F.arrow_udf("array<struct<json_path: string, json_type: string>>")
    def extract_fields_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(map(extract_fields, payloads.to_pylist()), result_type)

    return extract_fields_udf(payload_col)


def profile_payload_schemas(raw_settlements: DataFrame) -> DataFrame:
    """Return the payload count and first-seen and last-seen dates per `json_path` and `json_type`.

    Payloads are normalized and grouped first, so the Python UDF parses each distinct structure only once.
    """
    structure_stats = raw_settlements.groupBy(
        _normalize_payload("payload").alias("outline")
    ).agg(
        F.count("*").alias("payloads"),
        F.min("delivered_on").alias("first_seen"),
        F.max("delivered_on").alias("last_seen"),
    )
    return (
        structure_stats.select("*", F.inline(_extract_paths_and_types("outline")))
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
