"""Expressions over landed page files.

A page file holds one JSON object ``{count, next, previous, results[]}``.  The
body is parsed once into a VARIANT (``try_parse_json``), and every field is
read from that binary form, so one bad record or a field of an unexpected type
never nulls out the rest of the page the way a typed ``from_json`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A page file name: year folder, stem, range start and end, page number.
PAGE_PATH_PATTERN = r"^year=([0-9]{4})/([^_/]+)_([0-9]{8})_([0-9]{8})_([0-9]{3,})\.json$"

#: JSON whitespace before the opening and after the closing brace of an object.
_OBJECT_OPEN = r"^[ \t\r\n]*\{"
_OBJECT_CLOSE = r"\}[ \t\r\n]*$"


def is_json_file(path: Column) -> Column:
    """True for names ending in ``.json`` (not ``.json.tmp``, not ``.txt``)."""
    return path.endswith(".json")


def year_folder(path: Column) -> Column:
    """The year of a ``year=YYYY/`` folder prefix, as a 64-bit integer, else null."""
    y = F.regexp_extract(path, r"^year=([0-9]{4})/", 1)
    return F.when(y != "", y.cast("long"))


def parse_body(body: Column) -> Column:
    """The body as a VARIANT, null unless it is exactly one JSON object."""
    return F.when(body.rlike(_OBJECT_OPEN) & body.rlike(_OBJECT_CLOSE), F.try_parse_json(body))


def field(doc: Column, path: str, type_: str | None = None) -> Column:
    """``doc``'s value at JSON path ``path``; null when absent or not castable."""
    if type_ is None:
        return F.variant_get(doc, path, "variant")
    return F.try_variant_get(doc, path, type_)


def results_present(doc: Column) -> Column:
    """The page has a ``results`` key (JSON null counts as present)."""
    return F.variant_get(doc, "$.results", "variant").isNotNull()


def results_array(doc: Column) -> Column:
    """``results`` as an array of VARIANT records, null unless it is an array."""
    return F.try_variant_get(doc, "$.results", "array<variant>")


def is_object(value: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.try_variant_get(value, "$", "map<string,variant>").isNotNull()


def genre_elements(record: Column) -> Column:
    """A record's ``genres`` as ``array<struct<id, name>>``; null when absent or not an array."""
    return F.transform(
        F.try_variant_get(record, "$.genres", "array<variant>"),
        lambda g: F.struct(
            F.try_variant_get(g, "$.id", "bigint").alias("id"),
            F.try_variant_get(g, "$.name", "string").alias("name"),
        ),
    )


def platform_elements(record: Column) -> Column:
    """A record's ``platforms`` as ``array<struct<id, name>>`` of the nested platform object.

    An element whose ``platform`` is null or absent, or lacks an id, yields a
    null id.
    """
    return F.transform(
        F.try_variant_get(record, "$.platforms", "array<variant>"),
        lambda p: F.struct(
            F.try_variant_get(p, "$.platform.id", "bigint").alias("id"),
            F.try_variant_get(p, "$.platform.name", "string").alias("name"),
        ),
    )


def record_columns(record: Column) -> list[Column]:
    """The eight scalar fields of a game record, typed as the fact table stores them."""
    return [
        F.try_variant_get(record, "$.id", "bigint").alias("game_id"),
        F.try_variant_get(record, "$.name", "string").alias("name"),
        F.try_variant_get(record, "$.released", "string").alias("released"),
        F.try_variant_get(record, "$.rating", "double").alias("rating"),
        F.try_variant_get(record, "$.ratings_count", "bigint").alias("ratings_count"),
        F.try_variant_get(record, "$.added", "bigint").alias("added"),
        F.try_variant_get(record, "$.playtime", "bigint").alias("playtime"),
        F.try_variant_get(record, "$.metacritic", "bigint").alias("metacritic"),
    ]
