"""Pressing intensity: PPDA, passes allowed per defensive action (lower means more intense pressing).

The numerator counts the opponent's open-play passes in its own 60% of the pitch (x < 72, as every
team attacks towards x = 120); the denominator counts the team's own defensive actions in that same
zone seen from its side (x > 48). Coordinates are never mirrored.

Plan shape: one pass over the events aggregates both counts per (match, acting team), map-side
combined, so the busiest club's rows are pre-aggregated before any shuffle; only those per-match
counts (two rows per match) meet the unpivoted matches in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.schemas import (
    DEFENSIVE_ACTION_TYPES,
    PASS,
    PPDA_MAX_PASS_X,
    PPDA_MIN_ACTION_X,
    PPDA_TYPE,
    SET_PIECE_PASS_TYPES,
    SHOOTOUT_PERIOD,
    TACKLE_DUEL,
)


def team_matches(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side: match_id, team_id, team, opp_id."""
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("team"),
                 F.col("away_team_id").alias("opp_id")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("team"),
                 F.col("home_team_id").alias("opp_id")))
    return matches.select("match_id", F.inline(sides))


def is_open_play_pass(max_x: float) -> Column:
    """A pass of regular or extra time below ``max_x`` that is not a set piece (an untyped pass counts)."""
    return ((F.col("type") == PASS) & (F.col("period") < SHOOTOUT_PERIOD) & (F.col("x") < max_x)
            & ~F.coalesce(F.col("pass_type"), F.lit("")).isin(SET_PIECE_PASS_TYPES))


def is_defensive_action(min_x: float) -> Column:
    """An interception, foul, dribbled-past or tackle of regular or extra time above ``min_x``."""
    kind = F.col("type").isin(DEFENSIVE_ACTION_TYPES) | (
        (F.col("type") == TACKLE_DUEL[0]) & (F.col("duel_type") == TACKLE_DUEL[1]))
    return (F.col("period") < SHOOTOUT_PERIOD) & (F.col("x") > min_x) & kind


def acting_team_counts(events: DataFrame, by_period: bool = False, max_x: float = PPDA_MAX_PASS_X,
                       min_x: float = PPDA_MIN_ACTION_X) -> DataFrame:
    """Per match and acting team (and period): qualifying passes made and defensive actions made."""
    keys = ["match_id", "team_id"] + (["period"] if by_period else [])
    return (events.where(is_open_play_pass(max_x) | is_defensive_action(min_x))
            .groupBy(*keys).agg(F.count_if(is_open_play_pass(max_x)).alias("passes"),
                                F.count_if(is_defensive_action(min_x)).alias("actions")))


def match_side_counts(sides: DataFrame, counts: DataFrame, by_period: bool = False) -> DataFrame:
    """Per team_matches row (and period): opp_passes made by the opponent and def_actions by the team."""
    extra = ["period"] if by_period else []
    opp = counts.select("match_id", F.col("team_id").alias("opp_id"), *extra, F.col("passes").alias("opp_passes"))
    own = counts.select("match_id", "team_id", *extra, F.col("actions").alias("def_actions"))
    zero = F.lit(0).cast("bigint")
    if by_period:
        # Either count can exist without the other, so take the periods present in either.
        per = (opp.join(sides.select("match_id", "team_id", "opp_id"), ["match_id", "opp_id"])
               .join(own, ["match_id", "team_id", "period"], "full"))
        per = per.select("match_id", "team_id", "period", "opp_passes", "def_actions")
        return (sides.join(per, ["match_id", "team_id"], "left")
                .select("match_id", "team_id", "team", "opp_id", "period",
                        F.coalesce("opp_passes", zero).alias("opp_passes"),
                        F.coalesce("def_actions", zero).alias("def_actions")))
    return (sides.join(opp, ["match_id", "opp_id"], "left").join(own, ["match_id", "team_id"], "left")
            .select("match_id", "team_id", "team", "opp_id",
                    F.coalesce("opp_passes", zero).alias("opp_passes"),
                    F.coalesce("def_actions", zero).alias("def_actions")))


def ppda_ratio(passes: Column, actions: Column) -> Column:
    """passes / actions, exact, rounded half up to 2 decimals; NULL when there are no actions.

    Integer arithmetic keeps it exact: round(p / d, 2) = floor((200 p + d) / (2 d)) / 100 for p, d >= 0.
    """
    num, den = passes * 200 + actions, actions * 2
    # Floor division on whole numbers: num - num % den is an exact multiple of den.
    cents = ((num - num % den) / den).cast("bigint")
    return F.when(actions > 0, (cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(PPDA_TYPE))


def side_counts(matches: DataFrame, events: DataFrame, by_period: bool = False) -> DataFrame:
    return match_side_counts(team_matches(matches), acting_team_counts(events, by_period), by_period)


def opponent_passes(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team name: the opponents' open-play passes in their own 60% (teams with at least one)."""
    return (side_counts(matches, events).groupBy("team").agg(F.sum("opp_passes").cast("bigint").alias("opp_passes"))
            .where("opp_passes > 0"))


def defensive_actions(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team name: its defensive actions in the opponent's build-up zone (teams with at least one)."""
    return (side_counts(matches, events).groupBy("team").agg(F.sum("def_actions").cast("bigint").alias("def_actions"))
            .where("def_actions > 0"))


def matches_played(matches: DataFrame) -> DataFrame:
    """Per team name: loaded matches, with or without events."""
    return team_matches(matches).groupBy("team").agg(F.count(F.lit(1)).alias("matches"))


def team_ppda(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team name with both counts: matches, opp_passes, def_actions and ppda, ascending by ppda."""
    per = side_counts(matches, events).groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("opp_passes").cast("bigint").alias("opp_passes"),
        F.sum("def_actions").cast("bigint").alias("def_actions"))
    return (per.where((F.col("opp_passes") > 0) & (F.col("def_actions") > 0))
            .select("team", "matches", "opp_passes", "def_actions",
                    ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda"))
            .orderBy("ppda", "team"))


def ppda_ranking(ppda: DataFrame, n: int = 5) -> DataFrame:
    """Rank teams by ppda (ties share a rank) and flag the ``n`` most and least intense pressers.

    The ranking windows are global, but they run over one row per team, a set bounded by the
    number of clubs rather than by the event volume.
    """
    asc = Window.orderBy(F.col("ppda").asc(), F.col("team").asc())
    desc = Window.orderBy(F.col("ppda").desc(), F.col("team").asc())
    return ppda.select(
        "team", "ppda",
        F.rank().over(Window.orderBy("ppda")).cast("int").alias("rank"),
        (F.row_number().over(asc) <= n).alias("most_intense"),
        (F.row_number().over(desc) <= n).alias("least_intense")).orderBy("ppda", "team")


def ppda_by_half(matches: DataFrame, events: DataFrame) -> DataFrame:
    """PPDA per team name and half (periods 1 and 2), where both counts are at least one."""
    halves = events.where(F.col("period").isin(1, 2))
    per = (side_counts(matches, halves, by_period=True).where(F.col("period").isNotNull())
           .groupBy("team", "period").agg(F.sum("opp_passes").cast("bigint").alias("opp_passes"),
                                          F.sum("def_actions").cast("bigint").alias("def_actions")))
    return (per.where((F.col("opp_passes") >= 1) & (F.col("def_actions") >= 1))
            .select("team", F.col("period").cast("smallint").alias("period"), "opp_passes", "def_actions",
                    ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda")))


def match_ppda(matches: DataFrame, events: DataFrame) -> DataFrame:
    """PPDA of each team in each loaded match (NULL when it made no defensive action)."""
    return side_counts(matches, events).select(
        "match_id", "team_id", "opp_passes", "def_actions",
        ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda"))


def ppda_by_team_season(matches: DataFrame, events: DataFrame) -> DataFrame:
    """PPDA per team id within each competition-season, so namesakes and seasons stay apart."""
    per = side_counts(matches, events).join(matches.select("match_id", "competition_id", "season_id"), "match_id")
    agg = per.groupBy("competition_id", "season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("opp_passes").cast("bigint").alias("opp_passes"),
        F.sum("def_actions").cast("bigint").alias("def_actions"))
    return agg.withColumn("ppda", ppda_ratio(F.col("opp_passes"), F.col("def_actions")))


def opponent_adjusted_ppda(matches: DataFrame, events: DataFrame) -> DataFrame:
    """PPDA with each match's passes scaled by how much that opponent usually passes.

    An opponent that builds up a lot inflates the passes a team allows. For every match, the
    opponent's qualifying passes are divided by that opponent's average over its other matches and
    multiplied by the average over all team-matches, then summed per team name: adjusted_ppda =
    adjusted_opp_passes / def_actions. A match is left out of its own baseline, else a team would be
    measured against itself; where the opponent has no other match, or made no such pass in them, its
    passes count as they are. Teams are identified by id for the opponent
    averages, so namesakes do not share a baseline.
    """
    per = side_counts(matches, events)
    made = per.groupBy(F.col("opp_id").alias("team_id")).agg(F.sum("opp_passes").alias("all_passes"), F.count("*").alias("all_matches"))
    # One scalar reaches the Spark driver: the average over all team-matches.
    overall = per.agg(F.avg("opp_passes")).first()[0] or 0.0
    usual = F.try_divide(F.col("all_passes") - F.col("opp_passes"), F.col("all_matches") - 1)
    scaled = (per.join(made.withColumnRenamed("team_id", "opp_id"), "opp_id", "left")
              .withColumn("adj", F.when(usual > 0, F.col("opp_passes") * F.lit(float(overall)) / usual)
                          .otherwise(F.col("opp_passes").cast("double"))))
    agg = scaled.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("opp_passes").cast("bigint").alias("opp_passes"),
        F.sum("def_actions").cast("bigint").alias("def_actions"),
        F.sum("adj").alias("adjusted_opp_passes"))
    return (agg.where((F.col("opp_passes") > 0) & (F.col("def_actions") > 0))
            .select("team", "matches", "opp_passes", "def_actions",
                    ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda"),
                    F.round(F.col("adjusted_opp_passes"), 2).alias("adjusted_opp_passes"),
                    F.round(F.col("adjusted_opp_passes") / F.col("def_actions"), 2).alias("adjusted_ppda"))
            .orderBy("adjusted_ppda", "team"))


def ppda_by_matchweek(matches: DataFrame, events: DataFrame, match_weeks: DataFrame) -> DataFrame:
    """PPDA per team name and match week, to follow a team's pressing through a season.

    ``match_weeks`` (match_id, match_week) comes from each match's latest listing. Rows with both
    counts at least one; ppda exact and rounded half up to 2 decimals.
    """
    per = side_counts(matches, events).join(match_weeks, "match_id")
    agg = per.groupBy("team", "match_week").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("opp_passes").cast("bigint").alias("opp_passes"),
        F.sum("def_actions").cast("bigint").alias("def_actions"))
    return (agg.where((F.col("opp_passes") > 0) & (F.col("def_actions") > 0))
            .withColumn("ppda", ppda_ratio(F.col("opp_passes"), F.col("def_actions")))
            .orderBy("team", "match_week"))
