"""Streaming jobs, each a function of (spark, feeds_root) that runs its stream over every fetch
available and returns the maintained table.

The feeds are streamed from their Parquet files with ``availableNow``, so one call processes
everything that has arrived and stops; scheduling the same call again (or running the loader with a
continuous trigger) keeps the tables current: each job keeps its tables and its stream checkpoint in one
lasting folder per feeds folder, so the next call takes in only the files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import checks as ck
from touchline.operators import pressing as pr
from touchline.operators.ingest import Load
from touchline.plans.ingest_job import lasting_dir
from touchline.schemas import CHECK_NAMES, GOAL, SHOOTOUT_PERIOD, SHOT
from touchline.sources.feeds import read_feed
from touchline.streaming.loader import StreamingLoader, envelope_stream, feed_folders


def side_counts_table(load: Load) -> DataFrame:
    """Per loaded match and side: team name, opponent id, opp_passes and def_actions."""
    return pr.side_counts(load.matches, load.match_events)


def scorecard_table(load: Load) -> DataFrame:
    """Per loaded match: failing rows of each check and the number of failing checks."""
    return ck.match_quality_scorecard(load.matches, load.lineups, load.match_events)


def goal_tally_table(load: Load) -> DataFrame:
    """Per loaded match and team id: goals of periods 1-4 and shootout goals."""
    ev = load.match_events
    per = ev.groupBy("match_id", "team_id").agg(
        F.count_if((F.col("period") < SHOOTOUT_PERIOD) & ck.is_goal_event()).alias("goals"),
        F.count_if((F.col("period") == SHOOTOUT_PERIOD) & (F.col("type") == SHOT)
                   & (F.col("shot_outcome") == GOAL)).alias("shootout_goals"))
    zero = F.lit(0).cast("bigint")
    return (pr.team_matches(load.matches).select("match_id", "team_id").join(per, ["match_id", "team_id"], "left")
            .select("match_id", "team_id", F.coalesce("goals", zero).alias("goals"),
                    F.coalesce("shootout_goals", zero).alias("shootout_goals")))


def run_stream(spark: SparkSession, root: str, name: str, derived: dict | None = None,
               files_per_trigger: int | None = None) -> StreamingLoader:
    """Stream the feeds under ``root`` into the job's lasting warehouse and wait for it."""
    wh_root = lasting_dir(spark, f"touchline-{name}", root)
    loader = StreamingLoader(spark, wh_root, read_feed(spark, root, "competition_catalog"), derived)
    loader.run(envelope_stream(spark, feed_folders(spark, root), files_per_trigger), f"{wh_root}/_checkpoint")
    return loader


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """match_events maintained from the streamed feeds (id, match_id, idx, type, raw)."""
    loader = run_stream(spark, root, "stream-events")
    return loader.wh.read("match_events").select("id", "match_id", "idx", "type", "raw")


def stream_upsert_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matches table maintained from streamed match-list fetches."""
    return run_stream(spark, root, "stream-matches").wh.read("matches")


def stream_team_ppda(spark: SparkSession, root: str) -> DataFrame:
    """Team PPDA from per-match counts maintained as fetches arrive."""
    loader = run_stream(spark, root, "stream-ppda", {"side_counts": side_counts_table})
    per = loader.wh.read("side_counts").groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("opp_passes").cast("bigint").alias("opp_passes"),
        F.sum("def_actions").cast("bigint").alias("def_actions"))
    return (per.where((F.col("opp_passes") > 0) & (F.col("def_actions") > 0))
            .select("team", "matches", "opp_passes", "def_actions",
                    pr.ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda"))
            .orderBy("ppda", "team"))


def _check_rows(name: str):
    def rows(load: Load) -> DataFrame:
        return ck.run_checks(load.matches, load.lineups, load.match_events)[name]

    return rows


def stream_batch_checks(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded match: the eight checks re-run whenever a newer fetch of the match arrives.

    Each check's failing rows are kept as their own table (``failing_<check>``), replaced for the
    matches each batch touches, next to the per-match scorecard that is returned.
    """
    derived = {"scorecard": scorecard_table}
    derived.update({f"failing_{name}": _check_rows(name) for name in CHECK_NAMES})
    return run_stream(spark, root, "stream-checks", derived).wh.read("scorecard")


def live_goal_tally(spark: SparkSession, root: str) -> DataFrame:
    """Running goal count per match and team as event fetches arrive."""
    return run_stream(spark, root, "stream-goals", {"goal_tally": goal_tally_table}).wh.read("goal_tally")
