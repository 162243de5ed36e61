"""League tables that set the points won against those that the chances deserved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.pressing import team_matches
from touchline.schemas import SHOOTOUT_PERIOD, SHOT


def goal_distribution(chances: Column) -> Column:
    """Chance of 0, 1, 2, ... goals from independent chances given as an array of probabilities.

    Each chance shifts the distribution by one goal with its probability, so the result is exact.
    """
    def add(goals: Column, p: Column) -> Column:
        scored = F.concat(F.array(F.lit(0.0)), F.transform(goals, lambda g: g * p))
        missed = F.concat(F.transform(goals, lambda g: g * (1 - p)), F.array(F.lit(0.0)))
        return F.zip_with(missed, scored, lambda a, b: a + b)

    return F.aggregate(chances, F.array(F.lit(1.0)), add)


def points_expected(own: str, other: str) -> Column:
    """3 * P(own > other) + P(own = other) for two independent goal distributions."""
    return F.expr(f"""aggregate({own}, named_struct('goals', 0, 'fewer', 0D, 'points', 0D), (s, p) -> named_struct(
        'goals', s.goals + 1,
        'fewer', s.fewer + coalesce(get({other}, s.goals), 0D),
        'points', s.points + p * (3 * s.fewer + coalesce(get({other}, s.goals), 0D))), s -> s.points)""")


def expected_points_table(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per competition_id, season_id and team_id: matches, points and expected_points of matches that have events.

    Every shot of regular and extra time with a vendor xG from 0 to 1 is a chance of its own, penalties included; a
    side without any scores 0. A team's few shots of one match are all that is gathered in one row.
    """
    chance = (F.col("type") == SHOT) & (F.col("period") < SHOOTOUT_PERIOD) & F.col("shot_xg").between(0, 1)
    sides = events.groupBy("match_id", "team_id").agg(F.sort_array(F.collect_list(F.when(chance, F.col("shot_xg").cast("double")))).alias("chances"))
    goals = sides.select("match_id", "team_id", goal_distribution(F.col("chances")).alias("goals"))
    by_team = goals.groupBy("match_id").agg(F.map_from_entries(F.collect_list(F.when(F.col("team_id").isNotNull(), F.struct("team_id", "goals")))).alias("goals"))
    none = F.array(F.lit(1.0))
    scores = matches.select("match_id", "competition_id", "season_id", "home_team_id", "home_score", "away_score")
    played = team_matches(matches).join(scores, "match_id").join(by_team, "match_id")
    at_home = F.col("team_id") == F.col("home_team_id")
    ahead = F.when(at_home, F.col("home_score") - F.col("away_score")).otherwise(F.col("away_score") - F.col("home_score"))
    rated = played.select("competition_id", "season_id", "team_id", ahead.alias("ahead"),
                          F.coalesce(F.col("goals")[F.col("team_id")], none).alias("own"), F.coalesce(F.col("goals")[F.col("opp_id")], none).alias("other"))
    points = F.when(F.col("ahead") > 0, 3).when(F.col("ahead") == 0, 1).otherwise(0)
    return rated.groupBy("competition_id", "season_id", "team_id").agg(
        F.count("*").alias("matches"), F.sum(points).alias("points"), F.sum(points_expected("own", "other")).alias("expected_points"))
