"""Pressing jobs over the loaded tables, each a function of (spark, feeds_root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import pressing as pr
from touchline.plans.loading import loaded_tables
from touchline.sources.feeds import read_feed


def _me(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    matches, _, events = loaded_tables(spark, root)
    return matches, events


def team_matches(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded match as two rows, one per side, with the opponent."""
    return pr.team_matches(_me(spark, root)[0])


def opponent_passes(spark: SparkSession, root: str) -> DataFrame:
    """PPDA numerator per team name."""
    return pr.opponent_passes(*_me(spark, root))


def defensive_actions(spark: SparkSession, root: str) -> DataFrame:
    """PPDA denominator per team name."""
    return pr.defensive_actions(*_me(spark, root))


def matches_played(spark: SparkSession, root: str) -> DataFrame:
    """Loaded matches per team name."""
    return pr.matches_played(_me(spark, root)[0])


def team_ppda(spark: SparkSession, root: str) -> DataFrame:
    """PPDA per team name, ascending; also exposed to SQL as ``team_ppda``."""
    out = pr.team_ppda(*_me(spark, root))
    out.createOrReplaceTempView("team_ppda")
    return out


def ppda_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams ranked by PPDA with the five most and least intense pressers flagged."""
    return pr.ppda_ranking(pr.team_ppda(*_me(spark, root)))


def ppda_by_half(spark: SparkSession, root: str) -> DataFrame:
    """PPDA per team name and half."""
    return pr.ppda_by_half(*_me(spark, root))


def match_ppda(spark: SparkSession, root: str) -> DataFrame:
    """PPDA of each side in each loaded match."""
    return pr.match_ppda(*_me(spark, root))


def ppda_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """PPDA per team id within each competition-season."""
    return pr.ppda_by_team_season(*_me(spark, root))


def opponent_adjusted_ppda(spark: SparkSession, root: str) -> DataFrame:
    """PPDA with passes scaled by each opponent's usual passing volume."""
    return pr.opponent_adjusted_ppda(*_me(spark, root))


def ppda_by_matchweek(spark: SparkSession, root: str) -> DataFrame:
    """PPDA per team name and match week (the week of each match's latest listing)."""
    matches, events = _me(spark, root)
    weeks = (read_feed(spark, root, "match_feed").groupBy("match_id")
             .agg(F.max_by("match_week", "fetched_at").alias("match_week")))
    return pr.ppda_by_matchweek(matches, events, weeks)
