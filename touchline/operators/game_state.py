"""How teams play while ahead, level and behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.checks import is_goal_event
from touchline.operators.playing_time import MINUTE, match_clock, match_time
from touchline.operators.pressing import is_defensive_action, is_open_play_pass, ppda_ratio
from touchline.operators.shots import exact_sum
from touchline.schemas import PPDA_MAX_PASS_X, PPDA_MIN_ACTION_X, SHOOTOUT_PERIOD

STATES = {1: "ahead", 0: "level", -1: "behind"}
COUNTS = ["passes", "actions", "xg"]


def play_by_score(matches: DataFrame, events: DataFrame, modelled: DataFrame) -> DataFrame:
    """Time, pressing and chances of each team of a competition-season by the score at the time, three rows per team.

    A goal counts from the event after it. The few goals of a match are kept as one array and joined to its events, so
    events are counted where they lie, by match, side and state, before any of them moves.
    """
    played = events.where(F.col("period") < SHOOTOUT_PERIOD)
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1)
    teams = matches.select("match_id", "competition_id", "season_id", "home_team_id", "away_team_id")
    clock = match_clock(played).join(teams, "match_id")
    goals = (played.where(is_goal_event()).select("match_id", "idx", "period", "ts", "team_id").join(clock, "match_id")
             .where(side.isNotNull()).groupBy("match_id")
             .agg(F.array_sort(F.collect_list(F.struct("idx", match_time(F.struct("period", "ts")).alias("time"), side.alias("side")))).alias("goals")))
    scores = clock.join(goals, "match_id", "left").withColumn("goals", F.coalesce("goals", F.expr("cast(array() as array<struct<idx: int, time: bigint, side: int>>)")))

    # Each span between goals, with the home side's lead (as a sign) during it.
    spans = F.expr("""transform(sequence(0, size(goals)), i -> named_struct(
        'state', cast(sign(aggregate(slice(goals, 1, i), 0, (a, g) -> a + g.side)) as int),
        'time', greatest(coalesce(get(goals, i).time, ends) - coalesce(get(goals, i - 1).time, 0), 0)))""")
    time = scores.select("match_id", F.inline(spans)).groupBy("match_id", "state").agg(F.sum("time").alias("time"))

    state = F.expr("cast(sign(aggregate(filter(goals, g -> g.idx < idx), 0, (a, g) -> a + g.side)) as int)").alias("state")
    known = scores.select("match_id", "goals", "home_team_id", "away_team_id")
    a_pass, an_action = is_open_play_pass(PPDA_MAX_PASS_X), is_defensive_action(PPDA_MIN_ACTION_X)
    acts = (played.where(a_pass | an_action).select("match_id", "idx", "team_id", a_pass.alias("a_pass"), an_action.alias("an_action"))
            .join(known, "match_id").groupBy("match_id", state, side.alias("side")).agg(F.count_if("a_pass").alias("passes"), F.count_if("an_action").alias("actions")))
    chances = modelled.join(known, "match_id").groupBy("match_id", state, side.alias("side")).agg(exact_sum("provider_xg").alias("xg"))
    by_side = acts.join(chances, ["match_id", "state", "side"], "full").where("side is not null")
    counted = by_side.groupBy("match_id", "state").agg(*[F.sum(F.when(F.col("side") == s, F.col(c))).alias(f"{name}_{c}") for s, name in ((1, "home"), (-1, "away")) for c in COUNTS])

    # Both sides' view of every match and state.
    view = lambda team, sign, own, other: F.struct(
        F.col(team).alias("team_id"), (F.col("state") * sign).alias("own_state"), F.col(f"{other}_passes").alias("opp_passes"),
        F.col(f"{own}_actions").alias("def_actions"), F.col(f"{own}_xg").alias("xg"), F.col(f"{other}_xg").alias("xg_against"))
    views = F.inline(F.array(view("home_team_id", 1, "home", "away"), view("away_team_id", -1, "away", "home")))
    every = clock.select("match_id", "competition_id", "season_id", "home_team_id", "away_team_id", F.explode(F.array(*map(F.lit, STATES))).alias("state"))
    found = (every.join(time, ["match_id", "state"], "left").join(counted, ["match_id", "state"], "left")
             .select("competition_id", "season_id", "time", views).groupBy("competition_id", "season_id", "team_id", "own_state")
             .agg(F.coalesce(F.sum("time") / MINUTE, F.lit(0.0)).alias("minutes"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("opp_passes", "def_actions")],
                  *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(name) for c, name in (("xg", "provider_xg"), ("xg_against", "provider_xg_against"))]))
    names = F.create_map(*[F.lit(x) for pair in STATES.items() for x in pair])
    return found.select("competition_id", "season_id", "team_id", names[F.col("own_state")].alias("state"), "minutes", "opp_passes", "def_actions",
                        ppda_ratio(F.col("opp_passes"), F.col("def_actions")).alias("ppda"), "provider_xg", "provider_xg_against")
