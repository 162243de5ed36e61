"""Ratings, passing networks, likeness, play by score, xG across competitions and the field inventory against plain Python."""

import itertools
import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.feeds_builder import at, event, event_rows, file_row, make_feeds, match_row, one_match
from touchline.operators import game_state, inventory, ratings, scouting, transfer
from touchline.operators.ingest import build_load
from touchline.operators.shots import modelled_shots
from touchline.schemas import XG_FEATURES


def by_match(rows):
    """Each match's events, with the match time of each in seconds, and the match's length."""
    for match, own in itertools.groupby(rows, key=lambda r: r["match_id"]):
        own, length = list(own), defaultdict(float)
        for r in own:
            length[r["period"]] = max(length[r["period"]], r["ts"].total_seconds())
        for r in own:
            r["time"] = sum(s for p, s in length.items() if p < r["period"]) + r["ts"].total_seconds()
        yield match, own, sum(length.values())


def replayed_stints(rows, sides, shots):
    """Length in minutes, home and away players, others on the pitch and the lead in xG of each stint."""
    for match, own, end in by_match(rows):
        on, gone, changes = {}, set(), []
        for r in own:
            before = dict(on)
            if r["player_id"] in on and (r["type"] == "Substitution" or r["card"] in ("Red Card", "Second Yellow")):
                del on[r["player_id"]]
                gone.add(r["player_id"])
            names = [p["player"]["id"] for p in json.loads(r["raw"])["tactics"]["lineup"]] if r["type"] == "Starting XI" else [r["replacement_id"]] * (r["type"] == "Substitution")
            for p in names:
                if p is not None and p not in before and p not in gone:
                    on[p] = r["team_id"]
            if on != before:
                changes.append((r["idx"], r["time"], dict(on)))
        for (first, start, players), (last, stop, _) in itertools.pairwise([*changes, (10 ** 9, end, None)]):
            if stop > start:
                lead = sum((s["team_id"] == sides[match][0]) * s["provider_xg"] - (s["team_id"] == sides[match][1]) * s["provider_xg"] for s in shots[match] if first <= s["idx"] < last)
                yield (stop - start) / 60, *[[p for p, t in players.items() if t == side] for side in sides[match]], list(players), lead


def test_ratings_are_the_optimum(loaded):
    matches, lineups, events, rows = loaded
    modelled = modelled_shots(events, lineups)
    sides, shots = {m["match_id"]: (m["home_team_id"], m["away_team_id"]) for m in matches.collect()}, defaultdict(list)
    for s in modelled.collect():
        shots[s["match_id"]].append(s)
    want = list(replayed_stints(rows, sides, shots))
    place = {p: i for i, p in enumerate(sorted({p for s in want for p in s[3]}))}
    x, minutes = np.zeros((len(want), len(place) + 1)), np.zeros(len(place))
    for line, (length, home, away, players, _) in zip(x, want):
        line[-1] = 1
        for group, sign in ((home, 1), (away, -1)):
            line[[place[p] for p in group]] = sign
        minutes[[place[p] for p in players]] += length
    weight, lead = np.array([s[0] / 90 for s in want]), np.array([s[4] / s[0] * 90 for s in want])
    best = np.linalg.solve((x * weight[:, None]).T @ x + np.diag([10.0] * len(place) + [0.0]), x.T @ (weight * lead))
    spans = ratings.stints(matches, events, modelled).checkpoint()
    for direct_players in (4096, 0):
        found = {r["player_id"]: r for r in ratings.player_ratings(spans, direct_players).collect()}
        assert found.keys() == place.keys()
        assert all(r["rating"] == pytest.approx(best[place[p]], abs=1e-6) and r["minutes"] == pytest.approx(minutes[place[p]]) for p, r in found.items())
    assert ratings.player_ratings(spans.limit(0)).count() == 0


def test_play_by_score_matches_a_replay(loaded):
    matches, lineups, events, rows = loaded
    modelled, want = modelled_shots(events, lineups), defaultdict(lambda: np.zeros(5))
    xg = {(s["match_id"], s["idx"]): s["provider_xg"] for s in modelled.collect()}
    games = {m["match_id"]: m for m in matches.collect()}
    for match, own, end in by_match(rows):
        m, goals, since = games[match], Counter(), 0.0
        teams = m["home_team_id"], m["away_team_id"]
        cell = lambda team: want[m["competition_id"], m["season_id"], team, ["level", "ahead", "behind"][np.sign(goals[team] - goals[teams[team == teams[0]]])]]
        for team in teams:
            for state in ("ahead", "level", "behind"):
                want[m["competition_id"], m["season_id"], team, state] += 0
        for r in own:
            team, x = r["team_id"], r["x"]
            if team not in teams:
                continue
            other = teams[team == teams[0]]
            if r["type"] == "Pass" and x is not None and x < 72 and r["pass_type"] not in ("Corner", "Free Kick", "Throw-in", "Kick Off", "Goal Kick"):
                cell(other)[1] += 1
            if x is not None and x > 48 and (r["type"] in ("Interception", "Foul Committed", "Dribbled Past") or (r["type"], r["duel_type"]) == ("Duel", "Tackle")):
                cell(team)[2] += 1
            cell(team)[3] += xg.get((match, r["idx"]), 0)
            cell(other)[4] += xg.get((match, r["idx"]), 0)
            if (r["type"], r["shot_outcome"]) == ("Shot", "Goal") or r["type"] == "Own Goal For":
                for t in teams:
                    cell(t)[0] += max(0, r["time"] - since) / 60
                since = r["time"]
                goals[team] += 1
        for t in teams:
            cell(t)[0] += max(0, end - since) / 60
    found = {tuple(r)[:4]: [r["minutes"], r["opp_passes"], r["def_actions"], r["provider_xg"], r["provider_xg_against"]]
             for r in game_state.play_by_score(matches, events, modelled).collect()}
    assert found.keys() == want.keys() and all(found[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_influence_is_where_the_ball_ends_up(loaded):
    matches, lineups, events, rows = loaded
    season = {m["match_id"]: (m["competition_id"], m["season_id"]) for m in matches.collect()}
    team_of = {(r["match_id"], r["player_id"]): r["team_id"] for r in lineups.collect()}
    passes = defaultdict(Counter)
    for r in rows:
        a, b = r["player_id"], r["pass_recipient_id"]
        if r["type"] == "Pass" and r["pass_outcome"] is None and None not in (a, b, r["team_id"]) and a != b and team_of.get((r["match_id"], b)) == r["team_id"]:
            passes[*season[r["match_id"]], r["team_id"]][a, b] += 1
    found = defaultdict(dict)
    for r in scouting.pass_network(matches, lineups, events).collect():
        found[tuple(r)[:3]][r["player_id"]] = r
    assert found.keys() == passes.keys()
    for key, pairs in passes.items():
        players = {p for pair in pairs for p in pair}
        made, share = Counter(), dict.fromkeys(players, 1 / len(players))
        for (a, _), n in pairs.items():
            made[a] += n
        for _ in range(200):
            anywhere = sum(s * (0.15 if made[p] else 1) for p, s in share.items()) / len(players)
            after = dict.fromkeys(players, anywhere)
            for (a, b), n in pairs.items():
                after[b] += 0.85 * share[a] * n / made[a]
            share = after
        assert found[key].keys() == players
        assert all(r["passes"] == made[p] and r["influence"] == pytest.approx(share[p], abs=1e-9) for p, r in found[key].items())
        assert sum(r["received"] for r in found[key].values()) == sum(pairs.values())


def test_most_similar_players(loaded):
    *_, events, rows = loaded
    profiles = defaultdict(Counter)
    for r in rows:
        if r["player_id"] is not None and None not in (r["x"], r["y"]) and 0 <= r["x"] <= 120 and 0 <= r["y"] <= 80:
            profiles[r["player_id"]][r["type"], min(r["x"] // 10, 11), min(r["y"] // 10, 7)] += 1
    found = defaultdict(list)
    for r in sorted(scouting.similar_players(events, block=150).collect()):
        found[r["player_id"]].append(tuple(r)[1:])
    length = {p: sum(n * n for n in c.values()) ** 0.5 for p, c in profiles.items()}
    for p in sorted(profiles)[::17]:
        own = profiles[p]
        alike = {o: round(sum(n * c[k] for k, n in own.items()) / (length[p] * length[o]), 6) for o, c in profiles.items() if o != p}
        best = sorted((-s, o) for o, s in alike.items() if s > 0)[:10]
        assert found[p] == [(i, o, pytest.approx(-s, abs=2e-6), profiles[o].total()) for i, (s, o) in enumerate(best, 1)]


def test_models_of_other_competitions(loaded):
    matches, lineups, events, _ = loaded
    modelled = modelled_shots(events, lineups)
    shots = modelled.join(matches.select("match_id", "competition_id"), "match_id").toPandas()
    want = {}
    for competition in shots["competition_id"].unique():
        mine = shots["competition_id"] == competition
        x, y = shots.loc[~mine, XG_FEATURES], shots.loc[~mine, "label"].to_numpy()
        if len(set(y)) < 2:
            continue
        spread = x.std(ddof=0).where(lambda s: s > 0, 1)
        scaled = lambda rows: np.column_stack([np.ones(len(rows)), (rows - x.mean()) / spread])
        a, w = scaled(x), np.zeros(8)
        for _ in range(50):
            p = 1 / (1 + np.exp(-a @ w))
            penalty = np.diag([0.0] + [1.0] * 7)
            w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + penalty, a.T @ (p - y) + penalty @ w)
        p, own = 1 / (1 + np.exp(-scaled(shots.loc[mine, XG_FEATURES]) @ w)), shots.loc[mine, "label"].to_numpy()
        want[competition] = (mine.sum(), own.sum(), p.sum(), shots.loc[mine, "provider_xg"].sum(), -np.log(np.where(own == 1, p, 1 - p)).mean())
    found = {r["competition_id"]: tuple(r)[1:6] for r in transfer.xg_across_competitions(modelled, matches).collect()}
    assert found.keys() == want.keys() and all(found[c] == pytest.approx(want[c], abs=1e-6) for c in want)


def test_fields_are_counted_once_an_event(spark):
    # The events are made up, one of them cut off.
    bodies = [event(1, 1, "Pass", location=[1, 2.5], a={"b": [{"c": None}, {"c": True}, []]}), event(2, 2, "Pass", location=[]), {"type": 3}, '{"type": {"na', '[1]']
    feeds = make_feeds(spark, matches=[match_row(1, at(0)), match_row(1, at(1), comp=(11, 5))], events=event_rows(1, at(0), bodies[:1]) + 2 * event_rows(1, at(1), bodies) + event_rows(2, at(1), bodies),
                       files=[file_row("events", 1, at(0)), file_row("events", 1, at(1)), file_row("events", 2, at(1))])
    rows = inventory.event_field_inventory(feeds.match_feed, feeds.event_feed, feeds.feed_files).collect()
    assert all((r["competition_id"], r["season_id"]) == (10, 100) for r in rows)
    found = {tuple(r)[2:5]: r["events"] for r in rows}
    assert {k[1:]: n for k, n in found.items() if k[1][0] in "al" or k[0] is None} == {
        ("location", "array"): 2, ("location[]", "number"): 1, ("a", "object"): 1, ("a.b", "array"): 1, ("a.b[]", "object"): 1, ("a.b[]", "array"): 1,
        ("a.b[].c", "null"): 1, ("a.b[].c", "boolean"): 1, ("type", "number"): 1}
    assert found["Pass", "type.name", "string"] == 2


def test_two_players_who_pass_to_each_other_share_the_ball(spark):
    passes = [event(i, i, "Pass", player=a, **{"pass": {"recipient": {"id": b}}}) for i, (a, b) in enumerate([(101, 102), (102, 101), (101, 102), (101, 201), (101, 101)], 1)]
    load = build_load(one_match(spark, 1, passes))
    found = {r["player_id"]: tuple(r)[4:] for r in scouting.pass_network(load.matches, load.lineups, load.match_events).collect()}
    assert found == {101: (2, 1, pytest.approx(0.5)), 102: (1, 2, pytest.approx(0.5))}
