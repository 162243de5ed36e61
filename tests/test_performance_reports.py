"""Playing time, possession value, expected points and the like against plain Python over the same events."""

import itertools
import math
from collections import Counter, defaultdict

import pytest

from tests.feeds_builder import at, event, event_rows, file_row, make_feeds, one_match
from touchline.operators import changes, expected_points, playing_time, possession
from touchline.operators.ingest import build_load
from touchline.operators.shots import modelled_shots


def eleven(*players):
    return {"tactics": {"formation": 442, "lineup": [{"player": {"id": p, "name": "P"}, "jersey_number": 1} for p in players]}}


def minutes_of(spark, events):
    load = build_load(one_match(spark, 1, events))
    return {r["player_id"]: (r["team_id"], r["started"], r["minutes"]) for r in playing_time.player_minutes(load.match_events).collect()}


def test_minutes_by_hand(spark):
    dismissal = {"foul_committed": {"card": {"name": "Second Yellow"}}}
    change = lambda p: {"substitution": {"replacement": {"id": p}}}
    found = minutes_of(spark, [
        event(1, 1, "Starting XI", ts="00:00:00.000", **eleven(101, 102, 103)),
        event(2, 2, "Starting XI", ts="00:00:00.000", team=2, **eleven(201)),
        event(3, 3, "Pass", ts="00:48:00.000", player=101),                             # the first half lasts 48 minutes
        event(4, 4, "Player Off", period=2, ts="00:05:00.000", player=101),             # doesn't matter
        event(5, 5, "Substitution", period=2, ts="00:10:30.000", player=102, **change(104)),
        event(6, 6, "Foul Committed", period=2, ts="00:20:00.000", player=103, **dismissal),
        event(7, 7, "Substitution", period=2, ts="00:30:00.000", player=104, **change(105)),
        event(8, 8, "Substitution", period=2, ts="00:29:00.000", player=105, **change(102)),  # the clock went back; 102 came on before
        event(9, 9, "Pass", period=2, ts="00:42:00.000", player=101),
        event(10, 10, "Shot", period=5, ts="00:09:00.000", player=101)])
    assert found == {101: (1, True, 90.0), 102: (1, True, 58.5), 103: (1, True, 68.0), 201: (2, True, 90.0),
                     104: (1, False, 19.5), 105: (1, False, 0.0)}


def test_minutes_match_a_replay(loaded):
    import json

    _, _, events, rows = loaded
    want = {}
    for match, own in itertools.groupby(rows, key=lambda r: r["match_id"]):
        own, length = list(own), defaultdict(float)
        for r in own:
            length[r["period"]] = max(length[r["period"]], r["ts"].total_seconds())
        time = lambda r: sum(s for p, s in length.items() if p < r["period"]) + r["ts"].total_seconds()
        came, left = {}, {}
        for r in own:
            out = r["type"] == "Substitution" or r["card"] in ("Red Card", "Second Yellow")
            if out and r["player_id"] in came:
                left.setdefault(r["player_id"], time(r))
            names = [p["player"]["id"] for p in json.loads(r["raw"])["tactics"]["lineup"]] if r["type"] == "Starting XI" else [r["replacement_id"]] * (r["type"] == "Substitution")
            for p in names:
                if p is not None:
                    came.setdefault(p, (r["team_id"], r["type"] == "Starting XI", time(r)))
        for p, (team, started, on) in came.items():
            want[match, p] = (team, started, max(0.0, left.get(p, sum(length.values())) - on) / 60)
    found = {(r["match_id"], r["player_id"]): (r["team_id"], r["started"], r["minutes"]) for r in playing_time.player_minutes(events).collect()}
    assert found.keys() == want.keys()
    assert all(found[k][:2] == want[k][:2] and found[k][2] == pytest.approx(want[k][2]) for k in want)


def test_rates_per_90(loaded):
    _, lineups, events, _ = loaded
    minutes, modelled = playing_time.player_minutes(events), modelled_shots(events, lineups)
    time, shots = defaultdict(list), defaultdict(list)
    for r in minutes.collect():
        time[r["player_id"]].append(r["minutes"])
    for r in modelled.collect():
        shots[r["player_id"]].append((r["label"], r["provider_xg"]))
    found = {r["player_id"]: r for r in playing_time.player_xg_per_90(minutes, modelled, lineups).collect()}
    assert found.keys() == {p for p, t in time.items() if sum(t) > 0}
    for p, r in found.items():
        goals, xg = sum(g for g, _ in shots[p]), sum(x for _, x in shots[p])
        assert (r["matches"], r["shots"], r["goals"]) == (sum(t > 0 for t in time[p]), len(shots[p]), goals)
        assert r["goals_per_90"] == pytest.approx(90 * goals / sum(time[p])) and r["xg_per_90"] == pytest.approx(90 * xg / sum(time[p]))


def on_pitch(r, x, y):
    return r[x] is not None and r[y] is not None and 0 <= r[x] <= 120 and 0 <= r[y] <= 80


def zone(r, x, y):
    return min(int(r[x] // 10), 11), min(int(r[y] // 10), 7)


def test_zone_values_and_player_credits(loaded):
    _, _, events, rows = loaded
    shots, goals, moved, kept = Counter(), Counter(), Counter(), defaultdict(Counter)
    moves = []
    for r in rows:
        if on_pitch(r, "x", "y"):
            start = zone(r, "x", "y")
            if r["type"] == "Shot" and r["shot_type"] not in (None, "Penalty"):
                shots[start] += 1
                goals[start] += r["shot_outcome"] == "Goal"
            if r["type"] in ("Pass", "Carry") and on_pitch(r, "end_x", "end_y"):
                moved[start] += 1
                keeps = r["type"] == "Carry" or r["pass_outcome"] is None
                kept[start][zone(r, "end_x", "end_y")] += keeps
                moves.append((r["player_id"], start, zone(r, "end_x", "end_y"), keeps))
    value = {(x, y): 0.0 for x in range(12) for y in range(8)}
    for _ in range(3000):
        value = {z: (goals[z] + sum(n * value[e] for e, n in kept[z].items())) / max(1, shots[z] + moved[z]) for z in value}
    zones = possession.possession_value_zones(events)
    found = {(r["zone_x"], r["zone_y"]): r for r in zones.collect()}
    assert found.keys() == value.keys()
    assert all((r["shots"], r["moves"]) == (shots[z], moved[z]) and r["value"] == pytest.approx(value[z], abs=1e-9) for z, r in found.items())
    gained, lost = defaultdict(float), defaultdict(float)
    for p, start, end, keeps in moves:
        change = value[end] * keeps - value[start]
        gained[p] += max(0.0, change)
        lost[p] += max(0.0, -change)
    credits = {r["player_id"]: r for r in possession.player_possession_value(events, zones).collect()}
    assert credits.keys() == {p for p, *_ in moves} - {None}
    assert {p: r["moves"] for p, r in credits.items()} == {p: n for p, n in Counter(m[0] for m in moves).items() if p is not None}
    assert all(r["gained"] == pytest.approx(gained[p], abs=1e-7) and r["lost"] == pytest.approx(lost[p], abs=1e-7) for p, r in credits.items())


def test_pressing_payoff_matches_a_replay(loaded):
    matches, _, events, rows = loaded
    season, want = {}, {}
    for m in matches.collect():
        season[m["match_id"]] = (m["competition_id"], m["season_id"])
        for team in (m["home_team_id"], m["away_team_id"]):
            want[*season[m["match_id"]], team] = [0, 0, 0, 0, 0.0]
    for (match, _), own in itertools.groupby(sorted(rows, key=lambda r: (r["match_id"], r["period"], r["idx"])), key=lambda r: (r["match_id"], r["period"])):
        sequences = {}
        for r in own:
            if r["possession"] is not None and r["possession_team_id"] is not None:
                sequences.setdefault(r["possession"], []).append(r)
        for before, now in itertools.pairwise(sequences.values()):
            team, total = now[0]["possession_team_id"], want.get((*season[match], now[0]["possession_team_id"]))
            if total is None or team == before[0]["possession_team_id"] or now[0]["play_pattern"] not in ("Regular Play", "From Counter"):
                continue
            total[0] += 1
            ours = [r for r in now if r["team_id"] == team]
            if next((r["x"] for r in ours if r["x"] is not None), 0) > 48:
                total[1] += 1
                for r in ours:
                    if r["type"] == "Shot" and r["shot_type"] not in (None, "Penalty"):
                        total[2] += 1
                        total[3] += r["shot_outcome"] == "Goal"
                        total[4] += float(r["shot_xg"] or 0)
    found = {tuple(r)[:3]: list(r)[3:] for r in possession.pressing_payoff(matches, events).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k]) for k in want)
    assert sum(v[2] for v in want.values()) > 0


def test_expected_points_from_all_outcomes(spark):
    shot = lambda n, team, xg, **more: event(n, n, "Shot", team=team, shot={"provider_xg": xg, **more})
    chances = {1: [0.5, 0.1, 1.0, 0.25], 2: [0.3, 0.9]}
    events = [shot(i, team, xg) for i, (team, xg) in enumerate(((t, x) for t, xs in chances.items() for x in xs), 1)]
    load = build_load(one_match(spark, 1, [*events, shot(20, 2, 1.5), event(21, 21, "Shot", period=5, team=2, shot={"provider_xg": 0.7})], score=(1, 1)))
    want = {1: 0.0, 2: 0.0}
    for outcome in itertools.product((0, 1), repeat=6):
        p = math.prod(x if hit else 1 - x for x, hit in zip(chances[1] + chances[2], outcome))
        home, away = sum(outcome[:4]), sum(outcome[4:])
        want[1] += p * (3 * (home > away) + (home == away))
        want[2] += p * (3 * (away > home) + (home == away))
    found = {r["team_id"]: r for r in expected_points.expected_points_table(load.matches, load.match_events).collect()}
    assert all(found[t]["expected_points"] == pytest.approx(want[t]) and (found[t]["matches"], found[t]["points"]) == (1, 1) for t in want)
    single = build_load(one_match(spark, 1, [shot(1, 1, 0.5)], score=(0, 1)))
    found = {r["team_id"]: (r["points"], r["expected_points"]) for r in expected_points.expected_points_table(single.matches, single.match_events).collect()}
    assert found == {1: (0, 2.0), 2: (3, 0.5)}


def test_expected_points_count_each_match_once(loaded):
    matches, _, events, rows = loaded
    table = expected_points.expected_points_table(matches, events).collect()
    assert sum(r["matches"] for r in table) == 2 * events.select("match_id").distinct().count()
    assert all(0 <= r["expected_points"] <= 3 * r["matches"] and 0 <= r["points"] <= 3 * r["matches"] for r in table)


def test_revisions_compare_the_last_two_fetches(spark):
    old = [event(i, i, "Pass", player=p) for i, p in ((1, 101), (2, 101), (3, 101), (5, 101))]
    new = [event(1, 1, "Pass", player=101), event(2, 2, "Pass", player=102), event(4, 4, "Pass"), event(5, 5, "Pass", player=101), event(5, 5, "Pass", player=103)]
    bodies = [*new, "[1]", '{"index": 1}', '{"id": "x"']
    feeds = make_feeds(
        spark, events=event_rows(1, at(0), new) + event_rows(1, at(1), old) + 2 * event_rows(1, at(2), bodies) + event_rows(2, at(1), old) + event_rows(3, at(1), old),
        files=[file_row("events", 1, at(i)) for i in (0, 1, 2)] + [file_row("events", 2, at(1))] * 2 + [file_row("events", 3, at(i)) for i in (1, 2)] + [file_row("lineups", 2, at(5))])
    found = {r["match_id"]: tuple(r)[1:] for r in changes.event_revisions(feeds.event_feed, feeds.feed_files).collect()}
    assert found == {1: (at(1), at(2), 1, 1, 2), 3: (at(1), at(2), 0, 4, 0)}


def test_every_member_of_a_name_conflict_is_listed(spark):
    matches = spark.createDataFrame([(1, 10, "Aldoria", 20, "Bex"), (2, 10, "ALDORIA ", 30, "Bex"), (3, 40, "Cor", 10, "Aldoria")],
                                    "match_id long, home_team_id long, home_team string, away_team_id long, away_team string")
    lineups = spark.createDataFrame([(1, 5, "Cor"), (1, 6, "Ann"), (2, 7, "Ann"), (2, 6, "Ann")], "match_id long, player_id long, player_name string")
    assert sorted(map(tuple, changes.name_conflicts(matches, lineups).collect())) == [
        ("player", 6, "Ann", 2, 1, 2), ("player", 7, "Ann", 1, 1, 2), ("team", 10, "ALDORIA ", 1, 2, 1), ("team", 10, "Aldoria", 2, 2, 1),
        ("team", 20, "Bex", 1, 1, 2), ("team", 30, "Bex", 1, 1, 2)]
