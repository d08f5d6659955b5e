"""Games that the catalog holds under two ids, with titles that differ by a slip or two.

Comparing all titles of a release day would grow with the square of the day.  Instead, the
shorter of two titles is cut into one part more than the edits allowed.  Some part is then free
of edits and occurs in the longer title, moved by no more places than the edits can move it.  So
a join on parts proposes every pair that is close enough, and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import strict_date
from shelfspark.session import scratch_path

#: Most edits between two titles, and the characters of the shorter one that each edit takes.
MOST_EDITS = 2
CHARACTERS_PER_EDIT = 10


def plain_title(name: str | Column) -> Column:
    """The name in lower case, without outer white space and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _with_edits(titles: DataFrame) -> DataFrame:
    """Add ``most``, the edits that a title of ``length`` characters allows; titles that allow none go."""
    most = F.least(F.lit(MOST_EDITS), F.expr(f"int(length div {CHARACTERS_PER_EDIT})"))
    return titles.withColumn("most", most).where("most > 0")


def _with_parts(titles: DataFrame) -> DataFrame:
    """A row for each part of a title of ``length`` characters: where it starts and its size."""
    parts = titles.withColumn("part", F.explode(F.expr("sequence(0, most)")))
    start = F.expr("int((part * length) div (most + 1))")
    return parts.withColumn("start", start).withColumn("size", F.expr("int(((part + 1) * length) div (most + 1)) - start"))


def close_titles(titles: DataFrame) -> DataFrame:
    """Pairs of different titles of one ``released_date`` with the same ``digits`` that few edits separate.

    ``titles`` has a row per date and title, with any other columns.  The shorter title keeps its column names; those
    of the other start with ``other_``.  A pair may come more than once.
    """
    sized = titles.withColumn("length", F.length("title"))
    shorter = _with_parts(_with_edits(sized)).withColumn("text", F.expr("substring(title, start + 1, size)"))
    # the longer title looks for the parts of titles that are 0, 1, ... characters shorter
    longer = sized.withColumn("more", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))).withColumn("length", F.expr("length - more"))
    longer = _with_parts(_with_edits(longer).where("more <= most"))
    longer = longer.withColumn("moved", F.explode(F.expr("sequence(-int((most - more) div 2), int((most + more) div 2))")))
    longer = longer.where("start + moved >= 0 AND start + moved + size <= length + more")
    longer = longer.withColumn("text", F.expr("substring(title, start + moved + 1, size)"))
    key = ["released_date", "digits", "length", "part", "text"]
    others = longer.select(*key, *(F.col(c).alias(f"other_{c}") for c in titles.columns if c not in key))
    pairs = shorter.join(others, key).where("title <> other_title")
    return pairs.where(F.levenshtein("title", "other_title", MOST_EDITS).between(0, F.col("most")))


def duplicate_games(games: DataFrame) -> DataFrame:
    """Each game that is alike to one with a smaller id, with the smallest such id.

    ``games`` has one row per ``game_id``, with ``name`` and ``released``.  Alike games have the same valid release
    date, the same digits in their titles, since sequels differ there, and titles at most ``MOST_EDITS`` edits apart, one for each
    ``CHARACTERS_PER_EDIT`` characters of the shorter.  Games without a date or title are alike to none.  Equal titles meet as one row, however many games have them.
    """
    named = games.select("game_id", "name", plain_title("name").alias("title"), strict_date("released").alias("released_date"))
    named = named.where("game_id IS NOT NULL AND title <> '' AND released_date IS NOT NULL")
    first = F.min(F.struct("game_id", "name", "title")).alias("first")
    digits = F.regexp_replace("title", "[^0-9]", "").alias("digits")
    path = scratch_path(games.sparkSession, "titles")
    named.groupBy("released_date", "title", digits).agg(first).write.parquet(path)
    titles = games.sparkSession.read.parquet(path)
    # every title passes the first of its games to the titles close to it
    pairs = close_titles(titles)
    reached = titles.select("released_date", "title", "first").unionAll(
        pairs.select("released_date", F.explode(F.array(F.struct("title", F.col("other_first").alias("first")), F.struct(F.col("other_title").alias("title"), "first"))).alias("to"))
        .select("released_date", "to.title", "to.first")
    )
    firsts = reached.groupBy("released_date", "title").agg(F.min("first").alias("first"))
    found = named.join(firsts, ["released_date", "title"]).where("first.game_id < game_id")
    edits = F.levenshtein("title", "first.title").cast("long").alias("edits")
    return found.select("game_id", F.col("first.game_id").alias("first_id"), "name", F.col("first.name").alias("first_name"), edits)
