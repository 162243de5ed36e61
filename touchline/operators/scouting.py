"""Who a team's passing runs through, and which players are alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.possession import ZONES_X, ZONES_Y, on_pitch, zone
from touchline.schemas import PASS, SHOOTOUT_PERIOD

#: How often the ball follows the passes; otherwise it goes to any player of the network.
FOLLOWED = 0.85
#: Players compared at once.
BLOCK = 2000


def pass_network(matches: DataFrame, lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Passes made and received and the influence of each player in a team's passing, per competition-season.

    ``influence`` is the long-run share of the ball if it moves for ever as the passes did. Passes are counted per pair
    of team-mates first; a network is then one squad, solved as a small linear system.
    """
    made = (events.where((F.col("type") == PASS) & (F.col("period") < SHOOTOUT_PERIOD) & F.col("pass_outcome").isNull() & (F.col("player_id") != F.col("pass_recipient_id")))
            .groupBy("match_id", "team_id", "player_id", "pass_recipient_id").agg(F.count("*").alias("n")))
    listed = lineups.select("match_id", "team_id", F.col("player_id").alias("pass_recipient_id"))
    keys = ["competition_id", "season_id", "team_id"]
    pairs = (made.join(listed, ["match_id", "team_id", "pass_recipient_id"], "left_semi").join(matches.select("match_id", *keys[:2]), "match_id")
             .groupBy(*keys, "player_id", "pass_recipient_id").agg(F.sum("n").alias("n")))

    def influence(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        players, place = np.unique(pairs[["player_id", "pass_recipient_id"]].to_numpy(), return_inverse=True)
        place, n = place.reshape(-1, 2), len(players)
        passes = np.zeros((n, n))
        passes[place[:, 0], place[:, 1]] = pairs["n"]
        total = passes.sum(axis=1, keepdims=True)
        moves = np.where(total > 0, FOLLOWED * passes / np.maximum(total, 1) + (1 - FOLLOWED) / n, 1 / n)
        # The shares that stay the same after a move, and add up to 1.
        balance = moves.T - np.eye(n)
        balance[-1] = 1
        shares = np.linalg.solve(balance, np.eye(n)[-1])
        columns = {name: value for name, value in zip(keys, key)}
        return pd.DataFrame({**columns, "player_id": players, "passes": total[:, 0].astype(np.int64), "received": passes.sum(axis=0).astype(np.int64), "influence": shares})

    return pairs.groupBy(*keys).applyInPandas(
        influence, "competition_id long, season_id long, team_id long, player_id long, passes long, received long, influence double")


def similar_players(events: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``n`` players whose actions are most alike in kind and place, for every player: rank, other_id, similarity, other_events.

    Events are first reduced to counts per player, type and pitch zone. These profiles are compared exactly by cosine,
    one block of players with another in each task, and only a player's best ``n`` of each block go on.
    """
    acts = events.where((F.col("period") < SHOOTOUT_PERIOD) & F.col("player_id").isNotNull() & on_pitch("x", "y"))
    counts = acts.groupBy("player_id", "type", zone("x", "y").alias("zone")).agg(F.count("*").alias("n"))
    # The provider's few dozen event types.
    types = sorted(r["type"] for r in acts.select("type").distinct().collect())
    place = F.array_position(F.array(*map(F.lit, types)), F.col("type")) - 1 if types else F.lit(0)
    profiles = counts.groupBy("player_id").agg(F.collect_list((place * ZONES_X * ZONES_Y + F.col("zone")).cast("int")).alias("kinds"), F.collect_list("n").alias("counts"))
    profiles = profiles.checkpoint()
    blocks = -(-profiles.count() // block) or 1
    own = profiles.withColumn("own_block", F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    width = len(types) * ZONES_X * ZONES_Y

    def matrix(rows: pd.DataFrame) -> np.ndarray:
        found = np.zeros((len(rows), width))
        for line, kinds, numbers in zip(found, rows["kinds"], rows["counts"]):
            line[kinds] = numbers
        return found

    def compare(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        a, b, ids = matrix(mine), matrix(others), others["player_id"].to_numpy()
        lengths = np.sqrt((a * a).sum(axis=1))[:, None] * np.sqrt((b * b).sum(axis=1))
        alike = np.round(a @ b.T / lengths, 6)
        alike[mine["player_id"].to_numpy()[:, None] == ids] = 0
        found, sizes = [], b.sum(axis=1).astype(np.int64)
        for player, row in zip(mine["player_id"], alike):
            best = np.lexsort((ids, -row))[:n]
            best = best[row[best] > 0]
            found.append(pd.DataFrame({"player_id": player, "other_id": ids[best], "similarity": row[best], "other_events": sizes[best]}))
        return pd.concat(found) if found else pd.DataFrame({"player_id": [], "other_id": [], "similarity": [], "other_events": []})

    left = own.withColumn("other_block", every).groupBy("own_block", "other_block")
    right = own.withColumnRenamed("own_block", "other_block").withColumn("own_block", every).groupBy("own_block", "other_block")
    best = left.cogroup(right).applyInPandas(compare, "player_id long, other_id long, similarity double, other_events long")
    rank = F.row_number().over(Window.partitionBy("player_id").orderBy(F.desc("similarity"), "other_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("player_id", "rank", "other_id", "similarity", "other_events")
