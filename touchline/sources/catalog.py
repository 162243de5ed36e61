"""The competition catalog and the file listing: resolve a season, label the catalog, plan downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.ingest import listed_match_ids

# Defaults of the download planner: the season a user asks for when none is given.
DEFAULT_COMPETITION = "FIFA World Cup"
DEFAULT_SEASON = "2022"

# The same results stated in SQL over the feed tables (DuckDB dialect), for testing.
LIST_COMPETITIONS_SQL = """
SELECT DISTINCT competition_name || ' | ' || season_name AS label
FROM competition_catalog
WHERE competition_name IS NOT NULL AND season_name IS NOT NULL
ORDER BY label
"""

RESOLVE_COMPETITION_SQL = """
SELECT competition_id, season_id
FROM competition_catalog
WHERE competition_name = 'FIFA World Cup' AND season_name = '2022'
ORDER BY competition_id, season_id
LIMIT 1
"""

MISSING_FILES_SQL = """
WITH ids AS (SELECT DISTINCT match_id FROM match_feed WHERE match_id IS NOT NULL),
needed AS (
    SELECT 'events/' || match_id || '.json' AS path, 'events' AS kind, match_id FROM ids
    UNION ALL
    SELECT 'lineups/' || match_id || '.json' AS path, 'lineups' AS kind, match_id FROM ids
)
SELECT path, kind, match_id FROM needed
WHERE path NOT IN (SELECT path FROM feed_files WHERE path IS NOT NULL)
"""


def resolve_competition(catalog: DataFrame, competition_name: str, season_name: str) -> DataFrame:
    """Ids of the catalog row whose two names equal the parameters exactly (case and spaces matter).

    At most one row: the lowest competition_id, then the lowest season_id. No match gives no row.
    """
    hits = catalog.where((F.col("competition_name") == F.lit(competition_name))
                         & (F.col("season_name") == F.lit(season_name)))
    return hits.agg(F.min(F.struct("competition_id", "season_id")).alias("k")).where(
        F.col("k").isNotNull()).select("k.competition_id", "k.season_id")


def list_competitions(catalog: DataFrame) -> DataFrame:
    """Every distinct ``competition_name | season_name`` label, in code-point order."""
    label = F.concat(F.col("competition_name"), F.lit(" | "), F.col("season_name"))
    return (catalog.select(label.alias("label")).where(F.col("label").isNotNull()).distinct()
            .orderBy(F.col("label").cast("binary")))


def needed_files(match_ids: DataFrame) -> DataFrame:
    """The two per-match files every listed match needs: path, kind, match_id."""
    kinds = F.array(F.lit("events"), F.lit("lineups"))
    return (match_ids.select("match_id", F.explode(kinds).alias("kind"))
            .select(F.format_string("%s/%d.json", F.col("kind"), F.col("match_id")).alias("path"),
                    "kind", "match_id"))


def missing_files(match_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Events and line-up files of listed matches that were never fetched (a fetched ``[]`` is present)."""
    return needed_files(listed_match_ids(match_feed)).join(feed_files.select("path"), "path", "left_anti")


def season_match_ids(match_feed: DataFrame, season: DataFrame) -> DataFrame:
    """Distinct match ids listed under the resolved (competition_id, season_id)."""
    rows = match_feed.select(
        "match_id",
        F.col("competition.competition_id").alias("competition_id"),
        F.col("season.season_id").alias("season_id"))
    return rows.join(season, ["competition_id", "season_id"], "left_semi").select("match_id").distinct()


def plan_downloads(catalog: DataFrame, match_feed: DataFrame, feed_files: DataFrame,
                   competition_name: str = DEFAULT_COMPETITION, season_name: str = DEFAULT_SEASON) -> DataFrame:
    """Per-match files of one named season that have not been fetched yet: path, kind, match_id.

    The season is resolved in the catalog first; an unknown season yields no rows.
    """
    season = resolve_competition(catalog, competition_name, season_name)
    ids = season_match_ids(match_feed, season)
    return needed_files(ids).join(feed_files.select("path"), "path", "left_anti")
