"""Shot selection and the xG model matrix, plus shot-level summaries that need no model.

The modelled shots are the non-penalty shots of regular and extra time whose shooter is in the match
line-up and whose features are all present. The line-up join is an equi-join on (match_id,
player_id); both sides grow with the data, so no broadcast is forced and the adaptive planner picks
the strategy from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.pressing import team_matches
from touchline.schemas import GOAL, GOAL_X, GOAL_Y, HALF_GOAL_WIDTH, SHOOTOUT_PERIOD, SHOT, XG_FEATURES, XG_TYPE

PENALTY = "Penalty"
SELECT_SHOTS_COLUMNS = ["id", "match_id", "player_id", "player_name", "x", "y", "provider_xg", "goal", "header",
                        "free_kick", "first_time", "under_pressure", "counter"]
SHOT_FEATURES_COLUMNS = ["id", "player_name", "label", *XG_FEATURES, "provider_xg"]
EXCLUSION_REASONS = ["shootout", "no shot type", "penalty", "shooter not in line-up", "missing value", "modelled"]


def _shot_inputs(shots: DataFrame) -> DataFrame:
    """Shot events with their raw model inputs (before the line-up join), keeping team_id."""
    return shots.select(
        "id", "idx", "match_id", "team_id", "player_id", "period", "shot_type",
        F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
        F.col("shot_xg").cast("double").alias("provider_xg"),
        (F.col("shot_outcome") == GOAL).alias("goal"),
        (F.col("shot_body_part") == "Head").alias("header"),
        (F.col("shot_type") == "Free Kick").alias("free_kick"),
        F.coalesce(F.col("first_time"), F.lit(False)).alias("first_time"),
        "under_pressure",
        (F.col("play_pattern") == "From Counter").alias("counter"))


def _is_candidate() -> F.Column:
    return ((F.col("period") < SHOOTOUT_PERIOD) & F.col("shot_type").isNotNull()
            & (F.col("shot_type") != PENALTY))


def selected_shots_with_team(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """select_shots plus the acting team_id, used by per-team summaries."""
    shots = _shot_inputs(events.where(F.col("type") == SHOT)).where(_is_candidate())
    names = lineups.select("match_id", "player_id", "player_name")
    return shots.join(names, ["match_id", "player_id"])


def select_shots(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Non-penalty shots of periods 1-4 whose shooter is in the line-up, with raw model inputs."""
    return selected_shots_with_team(events, lineups).select(*SELECT_SHOTS_COLUMNS)


def with_geometry(shots: DataFrame) -> DataFrame:
    """Add distance to the goal centre and the angle between the posts, in radians."""
    dx = F.lit(GOAL_X) - F.col("x")
    dy = F.col("y") - F.lit(GOAL_Y)
    return (shots.withColumn("distance", F.hypot(dx, dy))
            .withColumn("angle", F.atan2(2 * HALF_GOAL_WIDTH * dx, dx * dx + dy * dy - HALF_GOAL_WIDTH ** 2)))


def shot_geometry(shots: DataFrame) -> DataFrame:
    """id, distance and angle for each selected shot (NULL x or y gives NULLs)."""
    return with_geometry(shots).select("id", "distance", "angle")


def _complete() -> F.Column:
    out = F.lit(True)
    for c in ["goal", "distance", "angle", "header", "free_kick", "under_pressure", "counter", "provider_xg"]:
        out = out & F.col(c).isNotNull()
    return out


def modelled_shots(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """The model matrix plus idx, match_id, team_id and player_id: label, the seven features as doubles, provider_xg."""
    shots = with_geometry(selected_shots_with_team(events, lineups)).where(_complete())
    return shots.select(
        "id", "idx", "match_id", "team_id", "player_id", "player_name",
        F.col("goal").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in XG_FEATURES],
        "provider_xg")


def shot_features(modelled: DataFrame) -> DataFrame:
    """The model matrix in its published column order."""
    return modelled.select(*SHOT_FEATURES_COLUMNS)


def shot_totals(features: DataFrame) -> DataFrame:
    """One row: modelled shots and their goals."""
    return features.agg(F.count(F.lit(1)).alias("shots"), F.count_if(F.col("label") == 1.0).alias("goals"))


def shot_exclusions(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Every shot event by the first reason it is not modelled; exactly six rows (0 when none)."""
    shots = with_geometry(_shot_inputs(events.where(F.col("type") == SHOT)))
    in_lineup = lineups.select("match_id", "player_id", F.lit(True).alias("listed"))
    shots = shots.join(in_lineup, ["match_id", "player_id"], "left")
    reason = (F.when(F.col("period") == SHOOTOUT_PERIOD, "shootout")
              .when(F.col("shot_type").isNull(), "no shot type")
              .when(F.col("shot_type") == PENALTY, "penalty")
              .when(F.col("listed").isNull(), "shooter not in line-up")
              .when(~_complete(), "missing value")
              .otherwise("modelled"))
    counts = shots.select(reason.alias("reason")).agg(*[
        F.count_if(F.col("reason") == r).alias(f"r{i}") for i, r in enumerate(EXCLUSION_REASONS)])
    stack = ", ".join(f"'{r}', r{i}" for i, r in enumerate(EXCLUSION_REASONS))
    return counts.select(F.expr(f"stack({len(EXCLUSION_REASONS)}, {stack}) as (reason, shots)"))


def exact_sum(xg: str) -> F.Column:
    """Sum of vendor xG values as decimals."""
    return F.sum(F.col(xg).cast(XG_TYPE))


def finishing_by_player(scored: DataFrame, our: bool = False) -> DataFrame:
    """Per player name: shots, goals, provider_xg (and our_xg) sums, goals minus provider xG.

    The vendor's values have five decimals and are summed as such, so that neither sums nor ties depend on
    the order of rows.
    """
    aggs = [F.count(F.lit(1)).alias("shots"), F.count_if(F.col("label") == 1.0).alias("goals")]
    if our:
        aggs.append(F.sum("our_xg").alias("our_xg"))
    aggs.append(exact_sum("provider_xg").alias("_exact"))
    return (scored.groupBy("player_name").agg(*aggs)
            .withColumn("provider_xg", F.col("_exact").cast("double"))
            .withColumn("goals_minus_provider_xg", (F.col("goals") - F.col("_exact")).cast("double")).drop("_exact"))


def player_finishing(features: DataFrame) -> DataFrame:
    """Goals against provider xG for every shooter name, unrounded and without a volume cut."""
    return finishing_by_player(features)


def top_finishers(scored: DataFrame, min_shots: int = 5, n: int = 8) -> DataFrame:
    """The ``n`` names with at least ``min_shots`` modelled shots that beat provider xG by the most.

    Sorted by the difference (ties by name), cut to ``n``, then rounded half to even to 2 places.
    """
    per = finishing_by_player(scored, our=True).where(F.col("shots") >= min_shots)
    top = per.orderBy(F.col("goals_minus_provider_xg").desc(), F.col("player_name").asc()).limit(n)
    return top.select("player_name", "shots", "goals", F.bround("our_xg", 2).alias("our_xg"),
                      F.bround("provider_xg", 2).alias("provider_xg"),
                      F.bround("goals_minus_provider_xg", 2).alias("goals_minus_provider_xg"))


def team_xg_by_match(matches: DataFrame, modelled: DataFrame) -> DataFrame:
    """Per loaded match and side: modelled shots, their goals and provider xG (zeros when none)."""
    per = modelled.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("shots"), F.count_if(F.col("label") == 1.0).alias("goals"),
        exact_sum("provider_xg").cast("double").alias("provider_xg"))
    return (team_matches(matches).select("match_id", "team_id").join(per, ["match_id", "team_id"], "left")
            .select("match_id", "team_id", F.coalesce("shots", F.lit(0).cast("bigint")).alias("shots"),
                    F.coalesce("goals", F.lit(0).cast("bigint")).alias("goals"),
                    F.coalesce("provider_xg", F.lit(0.0)).alias("provider_xg")))


def xg_for_against(matches: DataFrame, modelled: DataFrame) -> DataFrame:
    """Per competition-season and team id: modelled shots, goals and vendor xG for and against.

    Built from the per-match sides (each side's own shots are "for", the opponent's "against"), so
    each match contributes to both teams; teams of one season are kept apart from other seasons.
    """
    per_side = team_xg_by_match(matches, modelled)
    sides = team_matches(matches).select("match_id", "team_id", "opp_id")
    against = per_side.select("match_id", F.col("team_id").alias("opp_id"), F.col("shots").alias("shots_against"),
                              F.col("goals").alias("goals_against"), F.col("provider_xg").alias("xg_against"))
    joined = (sides.join(per_side, ["match_id", "team_id"]).join(against, ["match_id", "opp_id"])
              .join(matches.select("match_id", "competition_id", "season_id"), "match_id"))
    return joined.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("shots").cast("bigint").alias("shots_for"), F.sum("goals").cast("bigint").alias("goals_for"),
        F.sum("provider_xg").alias("xg_for"),
        F.sum("shots_against").cast("bigint").alias("shots_against"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        F.sum("xg_against").alias("xg_against"))
