"""Validation jobs over the loaded tables: the eight checks, their summary and the quality reports.

Each function takes (spark, feeds_root); the loaded tables come from the load job's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import checks as ck
from touchline.plans.ingest_job import shared_dir
from touchline.plans.loading import loaded_tables
from touchline.sources.feeds import Feeds


def goal_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Check 1: official score differs from the goals in the events."""
    matches, _, events = loaded_tables(spark, root)
    return ck.goal_mismatch(matches, events)


def events_after_red_card(spark: SparkSession, root: str) -> DataFrame:
    """Check 2: a dismissed player appears in a later on-pitch event."""
    return ck.events_after_red_card(loaded_tables(spark, root)[2])


def events_outside_sub_window(spark: SparkSession, root: str) -> DataFrame:
    """Check 3: a player acts outside the substitution window."""
    return ck.events_outside_sub_window(loaded_tables(spark, root)[2])


def bad_pass_recipient(spark: SparkSession, root: str) -> DataFrame:
    """Check 4: a pass recipient is not in the passer's team line-up."""
    _, lineups, events = loaded_tables(spark, root)
    return ck.bad_pass_recipient(events, lineups)


def location_out_of_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Check 5: a coordinate lies off the 120 x 80 pitch."""
    return ck.location_out_of_bounds(loaded_tables(spark, root)[2])


def broken_related_events(spark: SparkSession, root: str) -> DataFrame:
    """Check 6: a related event is missing or belongs to another match."""
    return ck.broken_related_events(loaded_tables(spark, root)[2])


def time_goes_backwards(spark: SparkSession, root: str) -> DataFrame:
    """Check 7: event time jumps back by more than one second within a period."""
    return ck.time_goes_backwards(loaded_tables(spark, root)[2])


def incomplete_shots(spark: SparkSession, root: str) -> DataFrame:
    """Check 8: a shot lacks xG, location or outcome."""
    return ck.incomplete_shots(loaded_tables(spark, root)[2])


def qa_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run all eight checks: write each one's failing rows as its own table, expose the checks and the
    summary to SQL by name, and return the summary (eight rows of check_name, failures)."""
    checks = ck.run_checks(*loaded_tables(spark, root))
    out_dir = out_dir or shared_dir(spark, "touchline-checks")
    for name, df in checks.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in checks}
    for name, df in written.items():
        df.createOrReplaceTempView(name)
    summary = ck.qa_summary(written)
    summary.createOrReplaceTempView("qa_summary")
    return summary


def match_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded match: failing rows of each check and the number of failing checks."""
    return ck.match_quality_scorecard(*loaded_tables(spark, root))


def season_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per competition-season: matches, failing matches and failing rows per check."""
    matches, lineups, events = loaded_tables(spark, root)
    catalog = Feeds.read(spark, root).catalog
    return ck.season_quality_scorecard(matches, ck.match_quality_scorecard(matches, lineups, events), catalog)


def repair_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Bounds and a corrected time for every backward time jump (the stored ts is left unchanged)."""
    return ck.repair_timestamps(loaded_tables(spark, root)[2])


def clock_resets_by_competition(spark: SparkSession, root: str) -> DataFrame:
    """Per competition-season: backward jumps and whistle-time clock resets."""
    matches, _, events = loaded_tables(spark, root)
    return ck.clock_resets_by_competition(matches, ck.time_goes_backwards(events))


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the loaded tables, the eight checks, their summary and team PPDA to SQL by name."""
    from touchline.operators.pressing import team_ppda

    matches, lineups, events = loaded_tables(spark, root)
    views = {"matches": matches, "lineups": lineups, "match_events": events}
    checks = ck.run_checks(matches, lineups, events)
    views.update(checks)
    views["qa_summary"] = ck.qa_summary(checks)
    views["team_ppda"] = team_ppda(matches, events)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
