"""Strict parsers for delimited text. Each returns null for malformed input that Spark would parse leniently."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV field values that are treated as null.
NULL_MARKERS = ("", "NULL", "null")

# Date formats and the regex that a value must fully match for each. Year 0000 is invalid.
DAY_FIRST = "d/M/yyyy"
YEAR_FIRST = "yyyy-M-d"
ISO_DATE = "yyyy-MM-dd"
_DATE_PATTERNS = {
    DAY_FIRST: r"\d{1,2}/\d{1,2}/(?!0000)\d{4}",
    YEAR_FIRST: r"(?!0000)\d{4}-\d{1,2}-\d{1,2}",
    ISO_DATE: r"(?!0000)\d{4}-\d{2}-\d{2}",
}

PLAIN_NUMERAL = r"[+-]?\d+(?:\.\d+)?"
SCIENTIFIC_NUMERAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d{1,3})?"

# Possessive quantifiers keep matching linear and avoid stack overflows on fields of any length.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def _match_or_empty(text: str, pattern: str) -> str:
    """Return SQL for the text if it fully matches `pattern`, otherwise an empty string, which casts to null."""
    return rf"regexp_extract({text}, r'\A(?:{pattern})\z', 0)"


def to_date(text: str, date_format: str) -> str:
    """Return SQL that parses a date in one of the supported formats; null if it is not a valid calendar date."""
    return f"try_to_date({_match_or_empty(text, _DATE_PATTERNS[date_format])}, '{date_format}')"


def to_decimal(text: str, decimal_type: str, pattern: str = PLAIN_NUMERAL) -> str:
    """Return SQL that parses a decimal, rounding half away from zero; null on invalid input or overflow."""
    return f"try_cast({_match_or_empty(text, pattern)} AS {decimal_type})"


def to_boolean(text: str) -> str:
    """Return SQL that parses exactly `true` or `false`; null for other boolean strings that Spark accepts."""
    return f"try_cast({_match_or_empty(text, 'true|false')} AS boolean)"


def split_csv_record(record: Column, num_fields: int) -> Column:
    """Split a CSV record into fields, keeping quotes; null on malformed quoting or an unexpected field count."""
    well_formed = record.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(
        well_formed,
        F.when(record.contains('"'), quoted_fields).otherwise(F.split(record, ",")),
    )


def parse_csv_field(field: Column) -> Column:
    """Unquote a CSV field and convert null markers to null, preserving spaces and backslashes."""
    is_null = field.isin(*NULL_MARKERS, *(f'"{marker}"' for marker in NULL_MARKERS))
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_null, None).when(field.startswith('"'), unquoted).otherwise(field)
