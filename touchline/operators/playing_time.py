"""Time on the pitch: when each player comes on and goes off, and rates per 90 minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.events import raw_field
from touchline.operators.shots import exact_sum
from touchline.schemas import DISMISSAL_CARDS, SHOOTOUT_PERIOD, SUBSTITUTION

STARTING_XI = "Starting XI"
#: In microseconds.
MINUTE = 60_000_000
LINEUP_JSON = "array<struct<player:struct<id:bigint>>>"


def clock_micros(ts: Column) -> Column:
    """A period clock as whole microseconds."""
    seconds = F.extract(F.lit("HOUR"), ts) * 3600 + F.extract(F.lit("MINUTE"), ts) * 60 + F.extract(F.lit("SECOND"), ts)
    return (seconds * 1_000_000).cast("bigint")


def period_starts(events: DataFrame) -> DataFrame:
    """``match_id``, ``period``, ``starts`` and ``ends`` in microseconds of match time, for regular and extra time.

    A period is as long as its greatest clock; match time runs on through the periods, without the breaks.
    """
    lengths = (events.where(F.col("period") < SHOOTOUT_PERIOD).groupBy("match_id", "period")
               .agg(clock_micros(F.max("ts")).alias("length")))
    so_far = Window.partitionBy("match_id").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return lengths.select("match_id", "period", (F.sum("length").over(so_far) - F.col("length")).alias("starts"),
                          F.sum("length").over(so_far).alias("ends"))


def arrivals(events: DataFrame) -> DataFrame:
    """Every time an event names a player as coming on: ``match_id``, ``player_id`` and ``came`` (idx, period, ts, team, started)."""
    came = lambda started: F.struct("idx", "period", "ts", "team_id", F.lit(started).alias("started")).alias("came")
    listed = F.from_json(raw_field(F.col("raw"), "$.tactics.lineup"), LINEUP_JSON)
    eleven = (events.where(F.col("type") == STARTING_XI)
              .select("match_id", F.explode(listed).alias("p"), came(True)).select("match_id", F.col("p.player.id").alias("player_id"), "came"))
    substitutes = events.where(F.col("type") == SUBSTITUTION).select("match_id", F.col("replacement_id").alias("player_id"), came(False))
    return eleven.unionByName(substitutes).where("player_id is not null")


def presences(events: DataFrame) -> DataFrame:
    """When each player came on and went off: match_id, player_id, ``came`` and ``left`` (null for those who stayed on).

    A player comes on with the first event that names them in the starting eleven or as a replacement, and goes off
    with their next substitution or dismissal. Only line-up, substitution and card events are compared, a few dozen a
    match.
    """
    events = events.where(F.col("period") < SHOOTOUT_PERIOD)
    on = arrivals(events).groupBy("match_id", "player_id").agg(F.min("came").alias("came"))
    leaves = (F.col("type") == SUBSTITUTION) | F.col("card").isin(DISMISSAL_CARDS)
    off = events.where(leaves & F.col("player_id").isNotNull()).select("match_id", "player_id", F.struct("idx", "period", "ts").alias("left"))
    later = F.when(F.col("left.idx") > F.col("came.idx"), F.col("left"))
    return on.join(off, ["match_id", "player_id"], "left").groupBy("match_id", "player_id", "came").agg(F.min(later).alias("left"))


def match_clock(events: DataFrame) -> DataFrame:
    """``match_id``, ``starts`` (period to match time, in microseconds) and ``ends``."""
    return period_starts(events).groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "starts"))).alias("starts"), F.max("ends").alias("ends"))


def match_time(event: Column) -> Column:
    """Match time in microseconds of an event (period, ts), beside the columns of ``match_clock``."""
    return F.col("starts")[event["period"]] + clock_micros(event["ts"])


def player_minutes(events: DataFrame) -> DataFrame:
    """Minutes on the pitch of each player who came on, per match: match_id, player_id, team_id, started, minutes.

    Who doesn't go off stays on until the last period ends. Clocks count as recorded; a time off before the time on gives 0.
    """
    played = F.coalesce(match_time(F.col("left")), F.col("ends")) - match_time(F.col("came"))
    return presences(events).join(match_clock(events), "match_id").select(
        "match_id", "player_id", F.col("came.team_id").alias("team_id"), F.col("came.started").alias("started"),
        (F.greatest(played, F.lit(0)) / MINUTE).alias("minutes"))


def player_xg_per_90(minutes: DataFrame, modelled: DataFrame, lineups: DataFrame) -> DataFrame:
    """Vendor xG and goals of each player per 90 minutes, for all who played at all; penalties are left out.

    Players are told apart by id; ``player_name`` is the first by code point of the names listed for them.
    """
    time = minutes.groupBy("player_id").agg(F.count_if(F.col("minutes") > 0).alias("matches"), F.sum("minutes").alias("minutes")).where("minutes > 0")
    shots = modelled.groupBy("player_id").agg(
        F.count("*").alias("shots"), F.count_if(F.col("label") == 1.0).alias("goals"), exact_sum("provider_xg").cast("double").alias("provider_xg"))
    names = lineups.groupBy("player_id").agg(F.min("player_name").alias("player_name"))
    rates = [(90 * F.col(c) / F.col("minutes")).alias(name) for c, name in (("goals", "goals_per_90"), ("provider_xg", "xg_per_90"))]
    return (time.join(names, "player_id", "left").join(shots, "player_id", "left").na.fill(0, ["shots", "goals", "provider_xg"])
            .select("player_id", "player_name", "matches", "minutes", "shots", "goals", "provider_xg", *rates))
