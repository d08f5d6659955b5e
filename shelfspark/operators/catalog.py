"""Operators over the catalog service's record feed.

The feed holds one row per state a game was served in.  Rows arrive roughly by
``updated`` but some arrive months late and some are served twice, so "current"
means greatest ``updated`` (ties to the last row in table order), never "last
row seen".  ``_file`` and ``_row`` carry table order (see ``read_catalog_feed``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import first_per_key, last_per_key, latest_within, previous_within

#: Value columns of one catalog state, in stored order.
STATE_COLUMNS = [
    "game_id", "name", "released", "rating", "ratings_count", "added", "playtime", "metacritic",
    "updated", "genres", "platforms", "stores",
]
#: Columns compared between consecutive states, in reporting order.
DIFF_COLUMNS = [
    "name", "released", "rating", "ratings_count", "added", "playtime", "metacritic", "genres", "platforms", "stores",
]
TABLE_ORDER = ["_file", "_row"]
#: Values that a landed record shares with a catalog state.
RECORD_COLUMNS = ["name", "released", "rating", "ratings_count", "added", "playtime", "metacritic"]


def distinct_states(feed: DataFrame, keep: str = "last") -> DataFrame:
    """Remove exact repeats, keeping one row per distinct state.

    ``_file``/``_row`` become the position of the repeat's last (``keep="last"``)
    or first occurrence.  Map-side partial aggregation collapses repeats before
    the shuffle, so even a state served millions of times stays cheap.
    """
    pick = F.max if keep == "last" else F.min
    return feed.groupBy(*STATE_COLUMNS).agg(pick(F.struct(*TABLE_ORDER)).alias("_at")).select(
        *STATE_COLUMNS, F.col("_at._file").alias("_file"), F.col("_at._row").alias("_row")
    )


def current_state(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each game's newest state: greatest ``updated``, ties to the last in table order.

    Late rows with an older ``updated`` never win.  Adds ``n_states``, the
    number of distinct states of the game.
    """
    columns = columns or STATE_COLUMNS
    states = distinct_states(feed, keep="last")
    order = F.struct("updated", "_file", "_row")
    return (
        states.groupBy("game_id")
        .agg(F.max_by(F.struct(*columns), order).alias("_s"), F.count(F.lit(1)).alias("n_states"))
        .select(*[F.col(f"_s.{c}").alias(c) for c in columns], "n_states")
    )


def current_values(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Only the chosen columns of each game's newest state (no repeat removal needed).

    Only ids and positions are sorted.  Whole rows are then picked by position, which
    spreads them evenly, however many states a game has.
    """
    newest = feed.groupBy("game_id").agg(F.max(F.struct("updated", *TABLE_ORDER)).alias("_at")).select("_at._file", "_at._row")
    return feed.join(newest.hint("shuffle_hash"), TABLE_ORDER, "left_semi").select("game_id", *columns)


def state_changes(feed: DataFrame) -> DataFrame:
    """What changed between consecutive distinct states of each game.

    States are ordered by ``updated``, ties by table order (first occurrence of
    a repeated state).  One row per consecutive pair with a difference, listing
    the changed columns in ``DIFF_COLUMNS`` order.  Nulls compare equal to
    nulls; arrays compare element by element.
    """
    states = distinct_states(feed, keep="first")
    paired = previous_within(
        states,
        ["game_id"],
        [F.col("updated").asc(), F.col("_file").asc(), F.col("_row").asc()],
        ["updated", *DIFF_COLUMNS],
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in DIFF_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        paired.where("has_previous")
        .select("game_id", "updated", F.col("prev_updated"), changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


def keep_first_row(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The whole first row of each game in table order, whatever its ``updated``."""
    return first_per_key(feed, ["game_id"], TABLE_ORDER, columns)


def keep_last_row(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The values of each game's last row in table order, nulls included."""
    return last_per_key(feed, ["game_id"], TABLE_ORDER, columns)


def genre_elements(feed: DataFrame) -> DataFrame:
    """Every element of every ``genres`` array: ``genre_id``, ``name``, ``updated``."""
    return feed.select("updated", F.explode("genres").alias("g")).select(
        F.col("g.id").alias("genre_id"), F.col("g.name").alias("name"), "updated"
    )


def platform_elements(feed: DataFrame) -> DataFrame:
    """Every element of every ``platforms`` array; a null element gives a null id and name."""
    return feed.select("updated", F.explode("platforms").alias("p")).select(
        F.col("p.platform.id").alias("platform_id"), F.col("p.platform.name").alias("name"), "updated"
    )


def name_variants(elements: DataFrame, key: str) -> DataFrame:
    """Ids served under at least two names, one row per id and name.

    Names compare exactly; a null name is a name of its own.  ``elements``
    counts elements with that id and name, ``last_seen`` is their newest
    ``updated``.
    """
    per_name = (
        elements.where(F.col(key).isNotNull())
        .groupBy(key, "name")
        .agg(F.count(F.lit(1)).alias("elements"), F.max("updated").alias("last_seen"))
    )
    multi = per_name.groupBy(key).agg(F.count(F.lit(1)).alias("_names")).where("_names >= 2").select(key)
    return per_name.join(multi, key, "left_semi")


def stale_rows(loaded_games: DataFrame, current: DataFrame) -> DataFrame:
    """Fact rows that no longer match the catalog's current state.

    ``current`` holds ``game_id, rating, added, released`` per game.  A row is
    'missing' when the catalog lacks the game and 'changed' when rating, added
    or released differ (null equal to null).
    """
    cur = current.select(
        "game_id",
        F.col("rating").alias("current_rating"),
        F.col("added").alias("current_added"),
        F.col("released").alias("current_released"),
        F.lit(True).alias("_known"),
    )
    rows = loaded_games.where(F.col("game_id").isNotNull()).select(
        "game_id",
        "year",
        F.col("rating").alias("loaded_rating"),
        F.col("added").alias("loaded_added"),
        F.col("released").alias("loaded_released"),
    )
    joined = rows.join(cur, "game_id", "left")
    differs = (
        ~F.col("loaded_rating").eqNullSafe(F.col("current_rating"))
        | ~F.col("loaded_added").eqNullSafe(F.col("current_added"))
        | ~F.col("loaded_released").eqNullSafe(F.col("current_released"))
    )
    status = F.when(F.col("_known").isNull(), F.lit("missing")).when(differs, F.lit("changed"))
    return joined.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "game_id", "year", "status", "loaded_rating", "current_rating", "loaded_added", "current_added",
        "loaded_released", "current_released",
    )


def records_as_of(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Each landed record against the state its game had when the page landed.

    ``records`` has ``file_path``, ``pos``, ``game_id``, ``landed_at`` and ``RECORD_COLUMNS``; those without an id are left out.
    The state is the newest one updated by then, ties to the last in table order.  ``state_updated`` is null if there was none,
    and so is ``differs``, which else lists the columns whose values are unequal; nulls equal each other.
    """
    known = feed.where("game_id IS NOT NULL AND updated IS NOT NULL")
    states = known.select("game_id", F.col("updated").alias("at"), *TABLE_ORDER, F.struct("updated", *RECORD_COLUMNS).alias("state"))
    landed = records.where("game_id IS NOT NULL").select(
        "game_id", F.col("landed_at").alias("at"), F.struct("file_path", "pos", *RECORD_COLUMNS).alias("record")
    )
    both = states.unionByName(landed, allowMissingColumns=True)
    # at one moment, states come before the records that may see them
    order = [F.col("at").asc(), F.col("record.file_path").asc_nulls_first(), F.col("record.pos").asc(), *(F.col(c).asc() for c in TABLE_ORDER)]
    found = latest_within(both, ["game_id"], order, "state", "then").where("record IS NOT NULL")
    unequal = [F.when(~F.col(f"record.{c}").eqNullSafe(F.col(f"then.{c}")), F.lit(c)) for c in RECORD_COLUMNS]
    differs = F.when(F.col("then").isNotNull(), F.array_compact(F.array(*unequal)))
    return found.select(
        "record.file_path", "record.pos", "game_id", F.col("at").alias("landed_at"), F.col("then.updated").alias("state_updated"), differs.alias("differs")
    )
