"""Build small feed tables in memory for tests. All names, ids and events here are made up."""

from __future__ import annotations

import datetime as dt
import json

from touchline.schemas import COMPETITION_CATALOG, EVENT_FEED, FEED_FILES, LINEUP_FEED, MATCH_FEED
from touchline.sources.feeds import Feeds

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


def match_row(match_id, fetched, home=(1, "Home FC"), away=(2, "Away FC"), score=(0, 0), stage="Group Stage",
              comp=(10, 100), date="2024-01-01"):
    return (match_id, f"matches/{comp[0]}/{comp[1]}.json", fetched, date, "18:00:00.000", score[0], score[1],
            "available", fetched, (comp[0], "Land", "Cup"), (comp[1], "2024"),
            None if stage is None else (1, stage), (home[0], home[1], "male"), (away[0], away[1], "male"),
            1, None, None)


def lineup_rows(match_id, fetched, team_id, players):
    """players: list of (player_id, name, jersey)."""
    lu = [(p, n, None, j, (1, "Land")) for p, n, j in players]
    return [(match_id, f"lineups/{match_id}.json", fetched, team_id, f"Team {team_id}", lu)]


def event(n: int, idx: int, type_: str, period: int = 1, ts: str = "00:00:01.000", minute: int = 0, second: int = 0,
          team: int | None = 1, player: int | None = None, **extra) -> dict:
    e = {"id": uid(n), "index": idx, "period": period, "timestamp": ts, "minute": minute, "second": second,
         "type": {"name": type_}}
    if team is not None:
        e["team"] = {"id": team}
    if player is not None:
        e["player"] = {"id": player}
    e.update(extra)
    return e


def event_rows(match_id, fetched, events):
    out = []
    for i, e in enumerate(events):
        body = e if isinstance(e, str) else json.dumps(e)
        out.append((match_id, f"events/{match_id}.json", fetched, i, body))
    return out


def file_row(kind, match_id, fetched, size=100):
    return (f"{kind}/{match_id}.json", kind, None, None, match_id, fetched, size)


def make_feeds(spark, matches=(), lineups=(), events=(), files=(), catalog=()) -> Feeds:
    return Feeds(
        catalog=spark.createDataFrame(list(catalog), COMPETITION_CATALOG),
        match_feed=spark.createDataFrame(list(matches), MATCH_FEED),
        lineup_feed=spark.createDataFrame(list(lineups), LINEUP_FEED),
        event_feed=spark.createDataFrame(list(events), EVENT_FEED),
        feed_files=spark.createDataFrame(list(files), FEED_FILES),
    )


def standard_lineups(match_id, fetched, home=1, away=2):
    """Eleven players per side: ids team*100 + 1..11."""
    return (lineup_rows(match_id, fetched, home, [(home * 100 + j, f"P{home * 100 + j}", j) for j in range(1, 12)])
            + lineup_rows(match_id, fetched, away, [(away * 100 + j, f"P{away * 100 + j}", j) for j in range(1, 12)]))


def one_match(spark, match_id, events, score=(0, 0), fetched=None, extra_files=()):
    """A loadable match with standard line-ups and the given event objects."""
    fetched = fetched or at(10)
    return make_feeds(
        spark,
        matches=[match_row(match_id, at(0), score=score)],
        lineups=standard_lineups(match_id, at(5)),
        events=event_rows(match_id, fetched, events),
        files=[file_row("events", match_id, fetched), file_row("lineups", match_id, at(5)), *extra_files])
