"""The warehouse: catalog tables whose loads switch to new files at once.

Tables live in one Spark database whose files sit under a shared root.  The
fact and both bridges are partitioned by load ``year``, so one year can be
replaced without touching the others; dimensions are unpartitioned and
upserted by key.

No load changes files that a reader may use.  It writes new ones beside them and then
adds one entry to a log in the root: a new *version*, which names the folder of every
table and year.  Loads inside ``with warehouse.together():`` share one version, so all
their tables switch together or, if any load fails, none does.  Older versions stay
readable.  A ``Warehouse`` keeps to the version it was opened with until it writes itself,
so a reader sees tables that belong together.  One load at a time may write to a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folder of the log of versions.
LOG = "_versions"
ENTRY = {"table": "string", "year": "long", "folder": "string", "columns": "string", "partitioned": "string", "buckets": "int"}
LOG_SCHEMA = "version int, " + ", ".join(f"{name} {kind}" for name, kind in ENTRY.items())
#: Tables partitioned by load year.
YEARLY_TABLES = ("loaded_games", "loaded_game_genre", "loaded_game_platform")


def collapse_by_key(source: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key (nulls one group), each value the greatest non-null one, else null."""
    return source.groupBy(key).agg(*[F.max(v).alias(v) for v in values])


class Warehouse:
    """A named Spark database of catalog tables under ``root``, as of ``version`` (the latest by default).

    The fact and both bridges are bucketed by ``game_id`` (``buckets`` files
    per load year, sorted by ``game_id``), so the marts' joins and per-game
    aggregations on ``game_id`` read co-located data and need no shuffle.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None, buckets: int | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"wh_{uuid.uuid4().hex[:10]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}'")
        #: Latest version, and its log entries by table.
        self.version, self._entries = self._logged(version)
        self._waiting: dict[str, list[dict]] | None = None
        for table in self._entries:
            self._point(table)

    # ------------------------------------------------------------ versions

    def _logged(self, version: int | None) -> tuple[int, dict[str, list[dict]]]:
        """A version and its entries; -1 and none in a new warehouse."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")
        except AnalysisException:
            log = self.spark.createDataFrame([], LOG_SCHEMA)
        if version is None:
            version = log.agg(F.max("version")).first()[0]
        found: dict[str, list[dict]] = {}
        for row in log.where(F.col("version") == version).collect():  # a row for each table and year
            found.setdefault(row["table"], []).append(row.asDict())
        if version is not None and not found:
            raise ValueError(f"{self.root} has no version {version}")
        return -1 if version is None else version, found

    def versions(self) -> DataFrame:
        """Every version with the folders that hold its rows: ``version``, ``table``, ``year`` and ``folder``."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")
        holds_rows = ~F.col("table").isin(*YEARLY_TABLES) | F.col("year").isNotNull()
        return log.where(holds_rows).select("version", "table", "year", "folder")

    @contextmanager
    def together(self) -> Iterator[None]:
        """Let all tables written in this block switch at once, and none if it fails; reads in it see the old tables."""
        if self._waiting is not None:
            yield
            return
        self._waiting = {}
        try:
            yield
            changed = self._waiting
        finally:
            self._waiting = None
        self._commit(changed)

    def _commit(self, changed: dict[str, list[dict]]) -> None:
        """Log a version with the changed tables' new entries, then point the tables at them."""
        if self._waiting is not None:
            self._waiting |= changed
            return
        if not changed:
            return
        entries, version = self._entries | changed, self.version + 1
        rows = [(version, *(entry[name] for name in ENTRY)) for table in entries for entry in entries[table]]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")
        self.version, self._entries = version, entries
        for table in changed:
            self._point(table)

    def _current(self, table: str) -> list[dict]:
        return (self._waiting or {}).get(table) or self._entries.get(table) or []

    def _point(self, table: str) -> None:
        """Define ``table`` over the files of its entries."""
        name, entries = self.name(table), self._entries[table]
        first = entries[0]
        layout = f"PARTITIONED BY ({first['partitioned']})" if first["partitioned"] else ""
        if first["buckets"]:
            layout += f" CLUSTERED BY (game_id) SORTED BY (game_id) INTO {first['buckets']} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({first['columns']}) USING parquet {layout} LOCATION '{self.root}/{first['folder']}'")
        years = " ".join(f"PARTITION (year={e['year']}) LOCATION '{self.root}/{e['folder']}'" for e in entries if e["year"] is not None)
        if years:
            self.spark.sql(f"ALTER TABLE {name} ADD {years}")
        elif first["partitioned"] and table not in YEARLY_TABLES:
            self.spark.catalog.recoverPartitions(name)

    # ------------------------------------------------------------ naming

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    # ------------------------------------------------------------ writes

    def _write(self, table: str, df: DataFrame, partitioned: str | None = None) -> list[dict]:
        """Write ``df`` to a new folder; its log entries, one for each year of a yearly table."""
        tag = uuid.uuid4().hex[:10]
        folder, staged = f"{table}/files-{tag}", self.name(f"_new_{table}_{tag}")
        yearly = table in YEARLY_TABLES
        partitioned, buckets = "year" if yearly else partitioned, self.buckets if yearly else 0
        # one writer per bucket, so each year holds one file per bucket rather than one per task and bucket
        writer = (df.repartition(buckets, "game_id") if yearly else df).write.format("parquet")
        if partitioned:
            writer = writer.partitionBy(partitioned)
        if yearly:
            writer = writer.bucketBy(buckets, "game_id").sortBy("game_id")
        years = []
        try:
            writer.option("path", f"{self.root}/{folder}").saveAsTable(staged)
            if yearly:
                years = [row[0].removeprefix("year=") for row in self.spark.sql(f"SHOW PARTITIONS {staged}").collect()]
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staged}")  # its files stay
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        entry = {"table": table, "year": None, "folder": folder, "columns": columns, "partitioned": partitioned, "buckets": buckets}
        return [entry, *(entry | {"year": int(year), "folder": f"{folder}/year={year}"} for year in years)]

    def create(self, table: str, df: DataFrame, partitioned: str | None = None) -> DataFrame:
        """Write ``df`` as the table's whole contents, then switch to it; yearly tables are partitioned by ``year``.

        Returns the written rows, also where the switch waits for other tables.
        """
        entries = self._write(table, df, partitioned)
        self._commit({table: entries})
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{entries[0]['folder']}")

    def replace_years(self, table: str, df: DataFrame, years: list[int]) -> None:
        """Let a yearly table hold exactly ``df``'s rows for ``years``; the files of other years stay as they are."""
        if not self._current(table):
            self.create(table, df)
            return
        columns = self.columns(table)
        written = self._write(table, df.select(*columns))
        kept = [entry for entry in self._current(table) if entry["year"] not in years]
        self._commit({table: kept + [entry for entry in written if entry["year"] is not None]})

    def attach(self, table: str, path: str) -> None:
        """Show Parquet files that lie elsewhere under a table's name, without copying them."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(table)} AS SELECT * FROM parquet.`{path}`")

    def seed(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Import an existing warehouse snapshot (one DataFrame per table) as one version."""
        with self.together():
            for table, df in tables.items():
                if not self.exists(table):
                    self.create(table, df)
        return self

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, creating the table when absent; existing rows stay as they are.

        A yearly table gets new files for the years of the new rows only.
        """
        if not self.exists(table):
            self.create(table, df)
            return
        both = self.table(table).unionByName(df.select(*self.columns(table)))
        if table not in YEARLY_TABLES:
            self.create(table, both)
            return
        years = [row[0] for row in df.select("year").distinct().collect()]
        self.replace_years(table, both.where(F.col("year").isin(years)), years)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's whole contents in one step (creating it when absent)."""
        self.create(table, df.select(*self.columns(table)) if self.exists(table) else df)

    def delete_partition(self, table: str, year: int) -> None:
        """Leave out one load year; nothing happens when the table or the year is missing."""
        entries = self._current(table)
        kept = [entry for entry in entries if entry["year"] != int(year)]
        if len(kept) < len(entries):
            self._commit({table: kept})

    def reload_partition(self, table: str, year: int, df: DataFrame) -> None:
        """Replace exactly the rows of ``year`` with ``df``, empty or not; running it twice gives the same table."""
        self.replace_years(table, df.withColumn("year", F.lit(int(year)).cast("long")), [int(year)])

    def create_dimension(self, table: str, source: DataFrame, key: str, values: list[str]) -> bool:
        """First load of a dimension: its distinct ``(key, values)`` rows.  Only when absent.

        Returns whether the table was created.
        """
        if self.exists(table):
            return False
        self.create(table, source.select(key, *values).distinct())
        return True

    def merge_dimension(self, table: str, source: DataFrame, key: str, values: list[str]) -> None:
        """Type-1 upsert: matched keys take the source values (even null), new keys are
        inserted, nothing is deleted; null keys never match, so null-key rows accumulate.

        The source is collapsed to one row per key first.
        """
        if not self.exists(table):
            self.create_dimension(table, source, key, values)
            return
        incoming = collapse_by_key(source, key, values).select(
            F.col(key).alias("_k"), *[F.col(v).alias(f"_new_{v}") for v in values], F.lit(True).alias("_hit")
        )
        target = self.table(table)
        both = target.join(incoming, target[key] == incoming["_k"], "full")
        merged = both.select(
            F.coalesce(key, "_k").alias(key),
            *[F.when(F.col("_hit"), F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        )
        self.replace(table, merged)

    def row_counts(self, tables: list[str]) -> DataFrame:
        """Rows per table and load year present (dimensions: one row, year null)."""
        frames = []
        for t in tables:
            if not self.exists(t):
                continue
            df = self.table(t)
            if "year" in df.columns:
                frames.append(df.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "year", "rows"))
            else:
                frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(t).alias("table_name"), F.lit(None).cast("long").alias("year"), "rows"
                ))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
