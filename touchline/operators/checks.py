"""The eight data-quality checks on the loaded tables, and the reports built from them.

Each check returns its failing rows as a lazy DataFrame; an empty result means the check passed.
Every check is keyed within a match, so joins and windows partition on ``match_id`` (plus player or
period) and never compare rows of different matches, except check 6 which follows links by id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.schemas import (
    AFTER_CARD_EXEMPT,
    CHECK_NAMES,
    DISMISSAL_CARDS,
    GOAL,
    OWN_GOAL_FOR,
    PASS,
    PITCH_LENGTH,
    PITCH_WIDTH,
    SHOOTOUT_PERIOD,
    SHOT,
    SUB_WINDOW_EXEMPT,
    SUBSTITUTION,
)

SUB_BEFORE = "before coming on"
SUB_AFTER = "after going off"


def is_goal_event() -> Column:
    """A goal for the acting team: a scored shot or an own goal credited to the benefiting team."""
    ev_type, outcome = F.col("type"), F.col("shot_outcome")
    return ((ev_type == SHOT) & (outcome == GOAL)) | (ev_type == OWN_GOAL_FOR)


def goals_per_team(events: DataFrame) -> DataFrame:
    """Goals of regular and extra time per match and team: match_id, team_id, goals."""
    return (events.where((F.col("period") < SHOOTOUT_PERIOD) & is_goal_event())
            .groupBy("match_id", "team_id").agg(F.count(F.lit(1)).alias("goals")))


def goal_mismatch(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Check 1: matches whose official score differs from the goals in their events (shootout excluded)."""
    goals = goals_per_team(events)
    home = goals.select("match_id", F.col("team_id").alias("home_team_id"), F.col("goals").alias("hg"))
    away = goals.select("match_id", F.col("team_id").alias("away_team_id"), F.col("goals").alias("ag"))
    zero = F.lit(0).cast("bigint")
    out = (matches.join(home, ["match_id", "home_team_id"], "left").join(away, ["match_id", "away_team_id"], "left")
           .select("match_id", "home_team", "away_team", "home_score",
                   F.coalesce("hg", zero).alias("home_from_events"), "away_score",
                   F.coalesce("ag", zero).alias("away_from_events")))
    return out.where((F.col("home_score") != F.col("home_from_events"))
                     | (F.col("away_score") != F.col("away_from_events")))


def events_after_red_card(events: DataFrame) -> DataFrame:
    """Check 2: events of a dismissed player after the dismissal, one row per (dismissal, event) pair."""
    cards = (events.where(F.col("card").isin(DISMISSAL_CARDS) & F.col("player_id").isNotNull())
             .select("match_id", "player_id", "card", F.col("minute").alias("card_minute"), F.col("idx").alias("card_idx")))
    later = events.where(~F.col("type").isin(AFTER_CARD_EXEMPT)).select("match_id", "player_id", "idx", "minute", "type")
    return (later.join(cards, ["match_id", "player_id"]).where(F.col("idx") > F.col("card_idx"))
            .select("match_id", "player_id", "card", "card_minute", "idx", "minute", "type"))


def substitutions(events: DataFrame) -> DataFrame:
    """Substitution events: match_id, sub_idx, sub_minute, player_off, player_on."""
    return events.where(F.col("type") == SUBSTITUTION).select(
        "match_id", F.col("idx").alias("sub_idx"), F.col("minute").alias("sub_minute"),
        F.col("player_id").alias("player_off"), F.col("replacement_id").alias("player_on"))


def events_outside_sub_window(events: DataFrame) -> DataFrame:
    """Check 3: a substitute acting before coming on, or a replaced player acting after going off."""
    subs = substitutions(events)
    ev = events.where(F.col("type") != SUB_WINDOW_EXEMPT).select("match_id", "player_id", "idx", "minute", "type")
    before = (ev.join(subs.withColumnRenamed("player_on", "player_id").drop("player_off"), ["match_id", "player_id"])
              .where(F.col("idx") < F.col("sub_idx"))
              .select("match_id", F.lit(SUB_BEFORE).alias("issue"), "player_id", "sub_minute", "minute", "type"))
    after = (ev.join(subs.withColumnRenamed("player_off", "player_id").drop("player_on"), ["match_id", "player_id"])
             .where(F.col("idx") > F.col("sub_idx"))
             .select("match_id", F.lit(SUB_AFTER).alias("issue"), "player_id", "sub_minute", "minute", "type"))
    return before.unionByName(after)


def bad_pass_recipient(events: DataFrame, lineups: DataFrame) -> DataFrame:
    """Check 4: passes whose recipient is not in the passer's team line-up (NULL-safe comparison)."""
    passes = events.where((F.col("type") == PASS) & F.col("pass_recipient_id").isNotNull())
    lu = lineups.select("match_id", F.col("player_id").alias("pass_recipient_id"),
                        F.col("team_id").alias("recipient_team_id"))
    return (passes.join(lu, ["match_id", "pass_recipient_id"], "left")
            .where(~F.col("recipient_team_id").eqNullSafe(F.col("team_id")))
            .select("match_id", "idx", "minute", "team_id", "player_id", "pass_recipient_id", "recipient_team_id"))


def is_off_pitch(length: int = PITCH_LENGTH, width: int = PITCH_WIDTH) -> Column:
    """Any stored coordinate lies outside the pitch, whose bounds belong to it; NULL never fails alone."""
    return (~F.col("x").between(0, length) | ~F.col("y").between(0, width)
            | ~F.col("end_x").between(0, length) | ~F.col("end_y").between(0, width))


def location_out_of_bounds(events: DataFrame, length: int = PITCH_LENGTH, width: int = PITCH_WIDTH) -> DataFrame:
    """Check 5: events with a coordinate off the pitch."""
    return events.where(is_off_pitch(length, width)).select("match_id", "idx", "minute", "type", "x", "y", "end_x", "end_y")


def broken_related_events(events: DataFrame) -> DataFrame:
    """Check 6: related ids that exist in no event of the same match (dangling or cross-match links).

    Event ids are unique across the loaded table, so "exists in the same match" is an anti join on
    (match_id, id); one row per list element, so an id listed twice gives two rows.
    """
    links = events.select("match_id", "idx", "type", F.explode("related_events").alias("related_id"))
    targets = events.select("match_id", F.col("id").alias("related_id"))
    return links.join(targets, ["match_id", "related_id"], "left_anti").select("match_id", "idx", "type", "related_id")


def _seconds(tolerance_s: float) -> Column:
    return F.make_dt_interval(secs=F.lit(tolerance_s))


def _in_period() -> Window:
    """The events of one match and period (a few thousand at most) in order."""
    return Window.partitionBy("match_id", "period").orderBy("idx")


def with_backward_flag(events: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Add prev_ts (the ts of the preceding event of the match and period) and ``backward``."""
    return (events.withColumn("prev_ts", F.lag("ts").over(_in_period()))
            .withColumn("backward", F.coalesce((F.col("prev_ts") - F.col("ts")) > _seconds(tolerance_s), F.lit(False))))


def time_goes_backwards(events: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """Check 7: the event after a step back in time of more than ``tolerance_s`` within a period."""
    return (with_backward_flag(events.select("match_id", "period", "idx", "type", "ts"), tolerance_s)
            .where("backward").select("match_id", "period", "idx", "type", "ts", "prev_ts"))


def is_incomplete_shot() -> Column:
    return (F.col("type") == SHOT) & (F.col("shot_xg").isNull() | F.col("x").isNull() | F.col("shot_outcome").isNull())


def incomplete_shots(events: DataFrame) -> DataFrame:
    """Check 8: shots lacking xG, x or an outcome (y is not tested; penalties and shootouts included)."""
    return (events.where(is_incomplete_shot())
            .select("match_id", "idx", "minute", "player_id", "shot_xg", "x", "y", "shot_outcome"))


def run_checks(matches: DataFrame, lineups: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """All eight checks by name, in check order."""
    return {
        "goal_mismatch": goal_mismatch(matches, events),
        "events_after_red_card": events_after_red_card(events),
        "events_outside_sub_window": events_outside_sub_window(events),
        "bad_pass_recipient": bad_pass_recipient(events, lineups),
        "location_out_of_bounds": location_out_of_bounds(events),
        "broken_related_events": broken_related_events(events),
        "time_goes_backwards": time_goes_backwards(events),
        "incomplete_shots": incomplete_shots(events),
    }


def numbered(name: str) -> str:
    return f"{CHECK_NAMES.index(name) + 1} {name}"


def qa_summary(checks: dict[str, DataFrame]) -> DataFrame:
    """Eight rows, one per check ordered by name: check_name and its failing-row count (0 = passed)."""
    parts = None
    for name in CHECK_NAMES:
        p = checks[name].agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(numbered(name)).alias("check_name"), "failures")
        parts = p if parts is None else parts.unionByName(p)
    return parts.orderBy("check_name")


def _turning_points(events: DataFrame) -> DataFrame:
    """Per match, when players were sent off, came on or went off: ``turns`` of kind, player_id and idx."""
    sent_off = F.when(F.col("card").isin(DISMISSAL_CARDS), F.struct(F.lit("card").alias("kind"), "player_id", "idx"))
    substituted = F.col("type") == SUBSTITUTION
    came_on = F.when(substituted, F.struct(F.lit("on").alias("kind"), F.col("replacement_id").alias("player_id"), "idx"))
    went_off = F.when(substituted, F.struct(F.lit("off").alias("kind"), "player_id", "idx"))
    return (events.where(F.col("card").isin(DISMISSAL_CARDS) | substituted)
            .select("match_id", F.explode(F.array_compact(F.array(sent_off, came_on, went_off))).alias("turn"))
            .groupBy("match_id").agg(F.collect_list("turn").alias("turns")))


def match_quality_scorecard(matches: DataFrame, lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Per loaded match, the failing-row count of each check and the number of checks failing.

    The counts equal the rows that the eight checks return, but all checks except the one of links share one pass
    over the events. It is dealt out by match once, and what a check looks up (line-ups, dismissals and substitutions,
    a few dozen entries a match) comes along as one row per match.
    """
    squads = lineups.groupBy("match_id").agg(F.collect_list(F.struct("player_id", "team_id")).alias("squad"))
    dealt = events.select("match_id", "period", "idx", "type", "ts", "team_id", "player_id", "x", "y", "end_x", "end_y",
                          "shot_xg", "shot_outcome", "pass_recipient_id").repartition("match_id")
    rows = (with_backward_flag(dealt).join(_turning_points(events), "match_id", "left").join(squads, "match_id", "left"))

    def turns(kind: str, is_wrong: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter("turns", lambda t: (t["kind"] == kind) & (t["player_id"] == F.col("player_id")) & is_wrong(t["idx"])))

    idx, one = F.col("idx"), F.lit(1)
    listed = F.filter("squad", lambda p: p["player_id"] == F.col("pass_recipient_id"))
    elsewhere = F.array_size(F.filter(listed, lambda p: ~p["team_id"].eqNullSafe(F.col("team_id"))))
    unlisted = F.coalesce(F.array_size(listed), F.lit(0)) == 0
    failing = {
        "events_after_red_card": F.when(~F.col("type").isin(AFTER_CARD_EXEMPT), turns("card", lambda at: idx > at)),
        "events_outside_sub_window": F.when(F.col("type") != SUB_WINDOW_EXEMPT,
                                            turns("on", lambda at: idx < at) + turns("off", lambda at: idx > at)),
        "bad_pass_recipient": F.when((F.col("type") == PASS) & F.col("pass_recipient_id").isNotNull(),
                                     F.when(unlisted, F.col("team_id").isNotNull().cast("int")).otherwise(elsewhere)),
        "location_out_of_bounds": F.when(is_off_pitch(), one),
        "time_goes_backwards": F.when(F.col("backward"), one),
        "incomplete_shots": F.when(is_incomplete_shot(), one),
    }
    goals = F.count_if((F.col("period") < SHOOTOUT_PERIOD) & is_goal_event()).alias("goals")
    per_team = rows.groupBy("match_id", "team_id").agg(goals, *[F.sum(c).alias(n) for n, c in failing.items()])
    links = broken_related_events(events).groupBy("match_id").agg(F.count(one).alias("broken_related_events"))
    scored = lambda side: F.coalesce(F.sum(F.when(F.col("team_id") == F.col(f"{side}_team_id"), F.col("goals"))), F.lit(0))
    differs = (F.max("home_score") != scored("home")) | (F.max("away_score") != scored("away"))
    counts = (matches.select("match_id", "home_team_id", "away_team_id", "home_score", "away_score")
              .join(per_team, "match_id", "left").groupBy("match_id")
              .agg(differs.cast("long").alias("goal_mismatch"), *[F.sum(n).alias(n) for n in failing])
              .join(links, "match_id", "left"))
    out = counts.select("match_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in CHECK_NAMES])
    return out.withColumn("failing_checks", sum((F.col(n) > 0).cast("int") for n in CHECK_NAMES).cast("int"))


def season_quality_scorecard(matches: DataFrame, scorecard: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per competition-season with loaded matches: names, matches, failing matches and rows per check."""
    names = catalog.select("competition_id", "season_id", "competition_name", "season_name").dropDuplicates(
        ["competition_id", "season_id"])
    per = scorecard.join(matches.select("match_id", "competition_id", "season_id"), "match_id")
    agg = per.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("failing_checks") > 0).alias("failing_matches"),
        *[F.sum(n).cast("bigint").alias(n) for n in CHECK_NAMES])
    return agg.join(names, ["competition_id", "season_id"], "left").select(
        "competition_id", "season_id", "competition_name", "season_name", "matches", "failing_matches", *CHECK_NAMES)


def repair_timestamps(events: DataFrame, tolerance_s: float = 1.0) -> DataFrame:
    """For each backward time jump: bounds for the true time, a corrected time and a reason.

    lower_ts is the ts of the latest linked earlier event of the same match and period (by idx),
    else prev_ts; upper_ts the ts of the next event of the period that is not itself a jump, NULL if
    none. corrected_ts is lower_ts. The stored ts is kept as recorded. Links are followed through the
    links of the rare jumps only, which the adaptive planner sends to the events where they are few.
    """
    flagged = with_backward_flag(events.select("match_id", "period", "idx", "type", "ts", "related_events"), tolerance_s)
    ok_ts = F.when(~F.col("backward"), F.col("ts"))
    later = _in_period().rowsBetween(1, Window.unboundedFollowing)
    jumps = flagged.withColumn("upper_ts", F.first(ok_ts, ignorenulls=True).over(later)).where("backward")
    links = jumps.select("match_id", "period", "idx", F.explode("related_events").alias("link_id"))
    targets = events.select("match_id", "period", F.col("id").alias("link_id"), F.col("idx").alias("link_idx"),
                            F.col("ts").alias("link_ts"))
    linked = (links.join(targets, ["match_id", "period", "link_id"]).where(F.col("link_idx") < F.col("idx"))
              .groupBy("match_id", "idx").agg(F.max_by("link_ts", "link_idx").alias("link_ts")))
    out = jumps.join(linked, ["match_id", "idx"], "left")
    lower = F.coalesce(F.col("link_ts"), F.col("prev_ts"))
    return out.select("match_id", "period", "idx", "type", "ts", lower.alias("lower_ts"), "upper_ts",
                      lower.alias("corrected_ts"), F.lit("time goes backwards").alias("reason"))


def clock_resets_by_competition(matches: DataFrame, jumps: DataFrame) -> DataFrame:
    """Per competition-season with loaded matches: matches, backward jumps, resets to the period start
    (a jump landing below one second) and matches with at least one reset."""
    reset = F.col("ts") < _seconds(1.0)
    per_match = jumps.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("jumps"), F.count_if(reset).alias("resets"))
    m = matches.select("match_id", "competition_id", "season_id").join(per_match, "match_id", "left")
    return m.groupBy("competition_id", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("jumps"), F.lit(0)).cast("bigint").alias("backward_jumps"),
        F.coalesce(F.sum("resets"), F.lit(0)).cast("bigint").alias("resets"),
        F.count_if(F.col("resets") > 0).alias("reset_matches"))
