"""What the provider changed or spelled in two ways: revised event files, and names that merge or split ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import is_json_object, raw_field
from touchline.operators.ingest import file_fetches


def event_revisions(event_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The latest fetch of each match's events against the one before: match_id, previous_fetch, latest_fetch, and how
    many events were added, removed and changed.

    Events are matched by id in lower case, and changed if their text is another; an id that repeats stands for all its
    texts. Rows that aren't a JSON object with an id don't count. Matches fetched at one time only are left out. Only
    the event rows of the two fetches are parsed, and their texts go through the shuffle as 128-bit digests.
    """
    times = F.sort_array(F.collect_set("fetched_at"), asc=False)
    fetches = file_fetches(feed_files, "events").groupBy("match_id").agg(times.alias("times")).where(F.size("times") > 1)
    fetches = fetches.select("match_id", F.col("times")[1].alias("previous_fetch"), F.col("times")[0].alias("latest_fetch"))
    both = fetches.select("match_id", F.explode(F.array("previous_fetch", "latest_fetch")).alias("fetched_at"), "latest_fetch")
    rows = event_feed.select("match_id", "fetched_at", "body").join(both, ["match_id", "fetched_at"])
    event = rows.where(is_json_object(F.col("body"))).select(
        "match_id", F.lower(raw_field(F.col("body"), "$.id")).alias("id"), (F.col("fetched_at") == F.col("latest_fetch")).alias("latest"), F.md5(F.col("body").cast("binary")).alias("digest"))
    texts = lambda latest: F.sort_array(F.collect_set(F.when(F.col("latest") == F.lit(latest), F.col("digest"))))
    ids = event.where("id is not null").groupBy("match_id", "id").agg(texts(False).alias("old"), texts(True).alias("new"))
    counts = ids.groupBy("match_id").agg(
        F.count_if(F.size("old") == 0).alias("added"), F.count_if(F.size("new") == 0).alias("removed"),
        F.count_if((F.size("old") > 0) & (F.size("new") > 0) & (F.col("old") != F.col("new"))).alias("changed"))
    return fetches.join(counts, "match_id", "left").na.fill(0, ["added", "removed", "changed"])


def name_conflicts(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Names that belong to several ids and ids that have several names: kind, id, name, matches, names_of_id, ids_of_name.

    ``kind`` is team or player. Names are compared exactly, as grouping by them does. All members of a conflict are listed.
    """
    sides = F.inline(F.array(*[F.struct(F.lit("team").alias("kind"), F.col(f"{s}_team_id").alias("id"), F.col(f"{s}_team").alias("name")) for s in ("home", "away")]))
    named = matches.select("match_id", sides).unionByName(
        lineups.select("match_id", F.lit("player").alias("kind"), F.col("player_id").alias("id"), F.col("player_name").alias("name")))
    pairs = named.groupBy("kind", "id", "name").agg(F.count_distinct("match_id").alias("matches"))
    per = lambda key, count: pairs.groupBy("kind", key).agg(F.count("*").alias(count))
    return (pairs.join(per("id", "names_of_id"), ["kind", "id"]).join(per("name", "ids_of_name"), ["kind", "name"])
            .where("names_of_id > 1 or ids_of_name > 1").select("kind", "id", "name", "matches", "names_of_id", "ids_of_name"))
