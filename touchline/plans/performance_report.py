"""Reports on players and teams over the loaded tables, each a function of (spark, feeds_root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import changes, expected_points, game_state, inventory, playing_time, possession, ratings, scouting, transfer
from touchline.operators.shots import modelled_shots
from touchline.plans.ingest_job import shared_dir
from touchline.plans.loading import loaded_tables
from touchline.sources.feeds import Feeds


def player_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes on the pitch of each player per match."""
    return playing_time.player_minutes(loaded_tables(spark, root)[2])


def player_xg_per_90(spark: SparkSession, root: str) -> DataFrame:
    """Vendor xG and goals of each player per 90 minutes."""
    _, lineups, events = loaded_tables(spark, root)
    return playing_time.player_xg_per_90(playing_time.player_minutes(events), modelled_shots(events, lineups), lineups)


def possession_value_zones(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a possession in each pitch zone ends in a goal."""
    return possession.possession_value_zones(loaded_tables(spark, root)[2])


def player_possession_value(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the table of zone values, and credit players for the moves that change possession value."""
    path, events = f"{out_dir or shared_dir(spark, 'touchline-possession')}/zone_values", loaded_tables(spark, root)[2]
    possession.possession_value_zones(events).coalesce(1).write.mode("overwrite").parquet(path)
    return possession.player_possession_value(events, spark.read.parquet(path))


def pressing_payoff(spark: SparkSession, root: str) -> DataFrame:
    """Balls that each team won in open play and high up, and what followed."""
    matches, _, events = loaded_tables(spark, root)
    return possession.pressing_payoff(matches, events)


def expected_points_table(spark: SparkSession, root: str) -> DataFrame:
    """Points of each team against those that its chances deserved."""
    matches, _, events = loaded_tables(spark, root)
    return expected_points.expected_points_table(matches, events)


def event_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What changed between the last two fetches of each match's events."""
    feeds = Feeds.read(spark, root)
    return changes.event_revisions(feeds.event_feed, feeds.feed_files)


def name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several ids, and ids with several names."""
    matches, lineups, _ = loaded_tables(spark, root)
    return changes.name_conflicts(matches, lineups)


def player_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the stints between changes of players, and rate players by the chances while they are on the pitch."""
    matches, lineups, events = loaded_tables(spark, root)
    path = f"{out_dir or shared_dir(spark, 'touchline-ratings')}/stints"
    ratings.stints(matches, events, modelled_shots(events, lineups)).write.mode("overwrite").parquet(path)
    return ratings.player_ratings(spark.read.parquet(path))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten players most like each player."""
    return scouting.similar_players(loaded_tables(spark, root)[2])


def pass_network(spark: SparkSession, root: str) -> DataFrame:
    """Players by their influence on their team's passing."""
    return scouting.pass_network(*loaded_tables(spark, root))


def play_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Pressing and chances of each team while ahead, level and behind."""
    matches, lineups, events = loaded_tables(spark, root)
    return game_state.play_by_score(matches, events, modelled_shots(events, lineups))


def xg_across_competitions(spark: SparkSession, root: str) -> DataFrame:
    """Each competition scored by an xG model of the others."""
    matches, lineups, events = loaded_tables(spark, root)
    return transfer.xg_across_competitions(modelled_shots(events, lineups), matches)


def event_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the provider's events, and how many events have it."""
    feeds = Feeds.read(spark, root)
    return inventory.event_field_inventory(feeds.match_feed, feeds.event_feed, feeds.feed_files)
