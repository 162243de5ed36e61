"""What possession is worth: the value of each pitch zone, the players who raise it, and what winning the ball yields."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.pressing import team_matches
from touchline.operators.shots import PENALTY
from touchline.schemas import GOAL, PASS, PITCH_LENGTH, PITCH_WIDTH, PPDA_MIN_ACTION_X, SHOOTOUT_PERIOD, SHOT

CARRY = "Carry"
#: Zones are squares of this side.
ZONE = 10
ZONES_X, ZONES_Y = PITCH_LENGTH // ZONE, PITCH_WIDTH // ZONE
#: Zone values are followed until none changes by more.
SETTLED = 1e-12
OPEN_PLAY = ["Regular Play", "From Counter"]


def on_pitch(x: str, y: str) -> Column:
    return F.col(x).between(0, PITCH_LENGTH) & F.col(y).between(0, PITCH_WIDTH)


def zone(x: str, y: str) -> Column:
    """Number of the zone that holds a point of the pitch; points on the far lines belong to the last zones."""
    place = lambda c, zones: F.least(F.floor(F.col(c) / ZONE), F.lit(zones - 1))
    return (place(x, ZONES_X) * ZONES_Y + place(y, ZONES_Y)).cast("int")


def is_open_shot() -> Column:
    """A shot whose type is known and not a penalty."""
    return (F.col("type") == SHOT) & (F.col("shot_type") != PENALTY)


def moves(events: DataFrame) -> DataFrame:
    """Passes and carries on the pitch: player_id, ``start`` and ``end`` zone, and whether the ball was ``kept``."""
    found = events.where((F.col("period") < SHOOTOUT_PERIOD) & on_pitch("x", "y") & on_pitch("end_x", "end_y") & F.col("type").isin(PASS, CARRY))
    kept = (F.col("type") == CARRY) | F.col("pass_outcome").isNull()
    return found.select("player_id", zone("x", "y").alias("start"), zone("end_x", "end_y").alias("end"), kept.alias("kept"))


def zone_values(shots: np.ndarray, goals: np.ndarray, moved: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Chance that a possession in each zone ends in a goal, from counts per zone and of kept moves between zones.

    Starting from 0, each step looks one more action ahead, until no value changes any more.
    """
    actions = np.maximum(shots + moved, 1)
    values = np.zeros(len(shots))
    while True:
        after = (goals + kept @ values) / actions
        if np.abs(after - values).max() <= SETTLED:
            return after
        values = after


def possession_value_zones(events: DataFrame) -> DataFrame:
    """Value of having the ball in each of the 96 zones: zone_x, zone_y, shots, moves, value.

    The events are reduced to counts per pair of zones in Spark, at most 96 * 96 rows whatever the number of
    matches; only that table is iterated.
    """
    count, steps = ZONES_X * ZONES_Y, moves(events).groupBy("start", "end").agg(F.count("*").alias("moves"), F.count_if("kept").alias("kept")).collect()
    shot_events = events.where((F.col("period") < SHOOTOUT_PERIOD) & on_pitch("x", "y") & is_open_shot())
    ends = shot_events.groupBy(zone("x", "y").alias("start")).agg(F.count("*").alias("shots"), F.count_if(F.col("shot_outcome") == GOAL).alias("goals")).collect()
    shots, goals, moved, kept = np.zeros(count), np.zeros(count), np.zeros(count), np.zeros((count, count))
    for r in steps:
        moved[r["start"]] += r["moves"]
        kept[r["start"], r["end"]] = r["kept"]
    for r in ends:
        shots[r["start"]], goals[r["start"]] = r["shots"], r["goals"]
    values = zone_values(shots, goals, moved, kept)
    rows = [(z // ZONES_Y, z % ZONES_Y, int(shots[z]), int(moved[z]), float(values[z])) for z in range(count)]
    return events.sparkSession.createDataFrame(rows, "zone_x int, zone_y int, shots long, moves long, value double")


def player_possession_value(events: DataFrame, zones: DataFrame) -> DataFrame:
    """What each player's passes and carries add to and take from possession value: player_id, moves, gained, lost.

    A kept move changes the value from that of its start zone to that of its end zone; a lost ball takes all of it.
    Equal moves of a player are counted first, so the table of zone values meets few rows.
    """
    values = zones.select((F.col("zone_x") * ZONES_Y + F.col("zone_y")).alias("zone"), "value")
    value_at = lambda name: F.broadcast(values.select(F.col("zone").alias(name), F.col("value").alias(f"{name}_value")))  # 96 rows
    counted = moves(events).where("player_id is not null").groupBy("player_id", "start", "end", "kept").agg(F.count("*").alias("moves"))
    change = F.when(F.col("kept"), F.col("end_value")).otherwise(0.0) - F.col("start_value")
    changed = counted.join(value_at("start"), "start").join(value_at("end"), "end").withColumn("change", change * F.col("moves"))
    return changed.groupBy("player_id").agg(
        F.sum("moves").alias("moves"), F.sum(F.greatest("change", F.lit(0.0))).alias("gained"), F.sum(F.greatest(-F.col("change"), F.lit(0.0))).alias("lost"))


def possessions(events: DataFrame) -> DataFrame:
    """One row per possession, with its team's part in it: match_id, period, first_idx, team_id, play_pattern, ``own``.

    A possession's first event gives its team and play pattern. ``own`` holds that team's first located event and
    its open-play shots, goals and vendor xG.
    """
    found = events.where((F.col("period") < SHOOTOUT_PERIOD) & F.col("possession").isNotNull() & F.col("possession_team_id").isNotNull())
    shot = is_open_shot()
    keys = ["match_id", "period", "possession"]
    by_team = found.groupBy(*keys, "team_id").agg(
        F.min(F.struct("idx", "possession_team_id", "play_pattern")).alias("first"),
        F.min(F.when(F.col("x").isNotNull(), F.struct("idx", "x"))).alias("located"),
        F.count_if(shot).alias("shots"), F.count_if(shot & (F.col("shot_outcome") == GOAL)).alias("goals"),
        F.sum(F.when(shot, F.col("shot_xg"))).alias("xg"))
    whole = by_team.groupBy(*keys).agg(F.min("first").alias("first"), F.collect_list(F.struct("team_id", "located", "shots", "goals", "xg")).alias("teams"))
    own = F.get(F.filter("teams", lambda t: t["team_id"] == F.col("first.possession_team_id")), F.lit(0))
    return whole.select("match_id", "period", F.col("first.idx").alias("first_idx"), F.col("first.possession_team_id").alias("team_id"),
                        F.col("first.play_pattern").alias("play_pattern"), own.alias("own"))


def pressing_payoff(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Balls won in open play, those won high up, and the shots, goals and vendor xG that followed these.

    One row per competition_id, season_id and team_id with a loaded match. The ball is won when the possession
    before, in the same period, was another team's. It is won high up when the team's first located event lies in
    the zone where pressing is measured.
    """
    before = F.lag("team_id").over(Window.partitionBy("match_id", "period").orderBy("first_idx"))
    won = possessions(events).withColumn("before", before).where((F.col("before") != F.col("team_id")) & F.col("play_pattern").isin(OPEN_PLAY))
    high = F.coalesce(F.col("own.located.x") > PPDA_MIN_ACTION_X, F.lit(False))
    per_match = won.groupBy("match_id", "team_id").agg(
        F.count("*").alias("regains"), F.count_if(high).alias("high_regains"),
        *[F.sum(F.when(high, F.col(f"own.{c}"))).alias(c) for c in ("shots", "goals", "xg")])
    sides = team_matches(matches).select("match_id", "team_id").join(matches.select("match_id", "competition_id", "season_id"), "match_id")
    counts = ["regains", "high_regains", "shots", "goals"]
    return (sides.join(per_match, ["match_id", "team_id"], "left").groupBy("competition_id", "season_id", "team_id")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.coalesce(F.sum("xg").cast("double"), F.lit(0.0)).alias("provider_xg")))
