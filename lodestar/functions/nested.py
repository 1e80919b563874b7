"""Parsing list-of-record columns written as Python literals.

The text uses single or double quotes and the bare words None, True and
False. Spark's JSON reader accepts single-quoted strings and arbitrary
backslash escapes; the bare words are rewritten to JSON where they stand as
values (after a quoted key and its colon, before a comma or closing brace), and
two-digit escapes to JSON's four digits. Text that still fails
to parse gives NULL, which callers count and treat as an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record layouts of each list column.
LIST_SCHEMAS = {
    "belongs_to_collection": "array<struct<id: bigint, name: string, poster_path: string, backdrop_path: string>>",
    "genres": "array<struct<id: bigint, name: string>>",
    "keywords": "array<struct<id: bigint, name: string>>",
    "production_companies": "array<struct<name: string, id: bigint>>",
    "production_countries": "array<struct<iso_3166_1: string, name: string>>",
    "spoken_languages": "array<struct<iso_639_1: string, name: string>>",
    "cast": ("array<struct<cast_id: bigint, character: string, credit_id: string, gender: int, id: bigint, "
             "name: string, order: int, profile_path: string>>"),
    "crew": ("array<struct<credit_id: string, department: string, gender: int, id: bigint, job: string, "
             "name: string, profile_path: string>>"),
}

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true", "mode": "PERMISSIVE"}


def literal_to_json(text: Column) -> Column:
    """Rewrite bare None / True / False values and \\xNN escapes to JSON's forms."""
    out = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")
    for word, js in (("None", "null"), ("True", "true"), ("False", "false")):
        out = F.regexp_replace(out, r"(['\"]:\s*)" + word + r"(\s*[,}\]])", "$1" + js + "$2")
    return out


def parse_list(text: Column, column: str) -> Column:
    """The parsed list (NULL where the text is NULL or does not parse)."""
    return F.from_json(literal_to_json(text), LIST_SCHEMAS[column], JSON_OPTIONS)


def parsed_or_empty(parsed: Column, column: str) -> Column:
    return F.coalesce(parsed, F.array().cast(LIST_SCHEMAS[column].replace(": ", ":")))


def failed(text: Column, parsed: Column) -> Column:
    """1 where non-NULL text did not parse, else 0."""
    return F.when(text.isNotNull() & parsed.isNull(), 1).otherwise(0)
