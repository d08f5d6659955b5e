"""Explicit schemas for every table the catalog jobs read or write.

Nothing is inferred: each reader and writer states its columns, so a null in an
integer column never changes the column's type and a new field in the raw data
never leaks into a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

GENRE_ELEMENT = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
PLATFORM_ELEMENT = T.StructType(
    [T.StructField("platform", T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))]
)
STORE_ELEMENT = T.StructType([T.StructField("store", T.StructType([T.StructField("id", T.LongType())]))])

#: Scalar fields of one game record, in the order the fact table stores them.
GAME_FIELDS = [
    ("game_id", T.LongType()),
    ("name", T.StringType()),
    ("released", T.StringType()),
    ("rating", T.DoubleType()),
    ("ratings_count", T.LongType()),
    ("added", T.LongType()),
    ("playtime", T.LongType()),
    ("metacritic", T.LongType()),
]
GAME_COLUMNS = [name for name, _ in GAME_FIELDS]

GAMES = T.StructType([T.StructField(n, t) for n, t in GAME_FIELDS] + [T.StructField("year", T.LongType())])
GENRES = T.StructType([T.StructField("genre_id", T.LongType()), T.StructField("name", T.StringType())])
PLATFORMS = T.StructType([T.StructField("platform_id", T.LongType()), T.StructField("name", T.StringType())])
GAME_GENRE = T.StructType(
    [T.StructField("game_id", T.LongType()), T.StructField("genre_id", T.LongType()), T.StructField("year", T.LongType())]
)
GAME_PLATFORM = T.StructType(
    [T.StructField("game_id", T.LongType()), T.StructField("platform_id", T.LongType()), T.StructField("year", T.LongType())]
)

CATALOG_VERSIONS = T.StructType(
    [T.StructField(n, t) for n, t in GAME_FIELDS]
    + [
        T.StructField("updated", T.TimestampType()),
        T.StructField("genres", T.ArrayType(GENRE_ELEMENT)),
        T.StructField("platforms", T.ArrayType(PLATFORM_ELEMENT)),
        T.StructField("stores", T.ArrayType(STORE_ELEMENT)),
    ]
)

PAGE_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("range_start", T.StringType()),
        T.StructField("range_end", T.StringType()),
        T.StructField("page", T.LongType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("result_count", T.LongType()),
    ]
)

#: Warehouse tables as an earlier load left them, by table name.
WAREHOUSE = {
    "loaded_games": GAMES,
    "loaded_game_genre": GAME_GENRE,
    "loaded_game_platform": GAME_PLATFORM,
    "genre_dim": GENRES,
    "platform_dim": PLATFORMS,
}

SOURCES = {
    "catalog_versions": CATALOG_VERSIONS,
    "page_files": PAGE_FILES,
    "topup_pages": PAGE_FILES,
    "api_requests": API_REQUESTS,
    **WAREHOUSE,
}
