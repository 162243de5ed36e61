"""Ratings of players by how the chances shift while they are on the pitch."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.playing_time import MINUTE, match_clock, match_time, presences

#: Weight of the squared ratings, in units of 90 minutes.
SHRINKAGE = 10.0
#: Up to so many players the model is solved directly, beyond by iteration.
DIRECT_PLAYERS = 4096
RATINGS = "player_id long, rating double"


def stints(matches: DataFrame, events: DataFrame, modelled: DataFrame) -> DataFrame:
    """Spans of a match without a change of players: match_id, minutes, ``home``, ``away`` and all ``players``, xg.

    ``xg`` is the home side's vendor xG in the span less the away side's. A match has a few dozen comings, goings and
    shots, so each match is put together as arrays.
    """
    came, left = F.col("came"), F.col("left")
    change = lambda event: F.struct(event["idx"].cast("long").alias("idx"), match_time(event).alias("time"))
    per_match = presences(events).join(match_clock(events), "match_id").groupBy("match_id", "ends").agg(
        F.collect_list(F.struct("player_id", came["team_id"].alias("team_id"), came["idx"].alias("came"), left["idx"].alias("left"))).alias("listed"),
        F.array_union(F.collect_set(change(came)), F.collect_set(F.when(left.isNotNull(), change(left)))).alias("changes"))
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1).when(F.col("team_id") == F.col("away_team_id"), -1).otherwise(0)
    teams = matches.select("match_id", "home_team_id", "away_team_id")
    chances = modelled.join(teams, "match_id").groupBy("match_id").agg(
        F.collect_list(F.struct("idx", (side * F.col("provider_xg")).alias("xg"))).alias("chances"))
    # After the last change there is no next one: that span lasts to the end.
    spans = F.expr("""transform(changes, (c, i) -> named_struct(
        'first', c.idx, 'next', get(changes, i + 1).idx, 'time', coalesce(get(changes, i + 1).time, ends) - c.time))""")
    found = (per_match.withColumn("changes", F.array_sort("changes")).join(teams, "match_id").join(chances, "match_id", "left")
             .withColumn("span", F.explode(spans)))
    on = F.expr("filter(listed, p -> p.came <= span.first and (p.left is null or p.left > span.first))")
    xg = F.expr("""aggregate(filter(chances, s -> s.idx >= span.first and (span.next is null or s.idx < span.next)), 0D, (a, s) -> a + s.xg)""")
    ids = lambda team: F.expr(f"transform(filter(on_pitch, p -> p.team_id = {team}), p -> p.player_id)")
    return found.where("span.time > 0").withColumn("on_pitch", on).select(
        "match_id", (F.col("span.time") / MINUTE).alias("minutes"), ids("home_team_id").alias("home"), ids("away_team_id").alias("away"),
        F.col("on_pitch.player_id").alias("players"), F.coalesce(xg, F.lit(0.0)).alias("xg"))


def player_ratings(spans: DataFrame, direct_players: int = DIRECT_PLAYERS) -> DataFrame:
    """Minutes of each player in any stint, and their rating: what they add to their side's xG lead per 90 minutes.

    A regression over the stints, weighted by their length, explains the lead in xG per 90 minutes by home advantage
    and the players on the pitch, home players counting 1 and away players -1; large ratings are held down by
    ``SHRINKAGE``. Stints are read several times, so pass a written or pinned table. The model, one number per player,
    is all that reaches the Spark driver.
    """
    minutes = spans.select("minutes", F.explode("players").alias("player_id")).groupBy("player_id").agg(F.sum("minutes").alias("minutes"))
    sides = spans.select(F.explode(F.concat("home", "away")).alias("player_id")).distinct()
    players = np.array(sorted(r["player_id"] for r in sides.collect()), np.int64)
    lead, weight = F.col("xg") / F.col("minutes") * 90, F.col("minutes") / 90
    rows = spans.select(lead.alias("label"), weight.alias("weight"), "home", "away")
    sums = rows.agg(F.sum("weight").alias("w"), F.sum(F.pow("weight", F.lit(2))).alias("ww"), (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("mean")).first()
    if not len(players):
        ratings = spans.sparkSession.createDataFrame([], RATINGS)
    else:
        squares = rows.agg(F.sum(F.col("weight") * F.pow(F.col("label") - F.lit(sums["mean"]), F.lit(2)))).first()[0]
        direct = len(players) <= direct_players
        # MLlib divides the penalty by the label's deviation: of the population if it solves directly, else of a sample.
        freedom = sums["w"] if direct else sums["w"] - sums["ww"] / sums["w"]
        deviation = (squares / freedom) ** 0.5 if freedom > 0 else 0.0

        @F.udf(VectorUDT())
        def on_pitch(home, away):
            signs = {int(i): 1.0 for i in np.searchsorted(players, home)} | {int(i): -1.0 for i in np.searchsorted(players, away)}
            return SparseVector(len(players), signs)

        model = LinearRegression(weightCol="weight", regParam=SHRINKAGE / sums["w"] * deviation, standardization=False, tol=1e-12, maxIter=1000,
                                 solver="normal" if direct else "l-bfgs").fit(rows.withColumn("features", on_pitch("home", "away")))
        ratings = spans.sparkSession.createDataFrame(list(zip(players.tolist(), model.coefficients.toArray().tolist())), RATINGS)
    return minutes.join(ratings, "player_id", "left").na.fill(0.0, ["rating"])
