"""Forms of ids, clocks and JSON bodies, and reports compared with values worked out by hand."""

import pytest

from tests.feeds_builder import at, event, event_rows, file_row, make_feeds, match_row, standard_lineups, uid
from touchline.functions.events import CLOCK_PATTERN, UUID_PATTERN, is_json_object
from touchline.operators import checks, pressing, shots
from touchline.operators.ingest import build_load, season_load_report
from touchline.schemas import CHECK_NAMES
from touchline.sources import catalog


@pytest.mark.parametrize("body, expected", [
    ('{"a": 1}', True), (' {"a": [1, {"b": "]"}]} \n', True), ('{}', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ('{"a": ', False), ('[1]', False), ('3', False), ('', False), (None, None)])
def test_only_a_single_json_object_is_well_formed(spark, body, expected):
    df = spark.createDataFrame([(body,)], "body string")
    assert bool(df.select(is_json_object(df.body)).first()[0]) == bool(expected)


def test_ids_and_clocks_end_where_the_text_ends(spark):
    df = spark.createDataFrame([(uid(1), "00:00:01.000"), (uid(1) + "\n", "00:00:01.000\n")], "id string, ts string")
    assert [tuple(r) for r in df.select(df.id.rlike(UUID_PATTERN), df.ts.rlike(CLOCK_PATTERN)).collect()] == [(True, True), (False, False)]


def passes(start: int, n: int, team: int, x: float = 30.0) -> list[dict]:
    return [event(start + i, start + i, "Pass", team=team, location=[x, 40.0]) for i in range(n)]


def load_of(spark, played):
    """Loaded matches from (match_id, home team, away team, events); all names are made up."""
    return build_load(make_feeds(
        spark, matches=[match_row(m, at(0), home=(h, f"T{h}"), away=(a, f"T{a}"), comp=(10, 100 + m % 2)) for m, h, a, _ in played],
        lineups=[r for m, h, a, _ in played for r in standard_lineups(m, at(5), h, a)],
        events=[r for m, _, _, events in played for r in event_rows(m, at(10), events)],
        files=[file_row(kind, m, at(10 if kind == "events" else 5)) for m, *_ in played for kind in ("events", "lineups")]))


def tackle(n: int, team: int, x: float = 80.0) -> dict:
    return event(n, n, "Interception", team=team, location=[x, 40.0])


def test_pressing_counts_and_opponent_baseline(spark):
    # Team 3 makes 40 passes against team 1 and 4 against team 2; each opponent makes one defensive action.
    load = load_of(spark, [(1, 1, 3, passes(100, 40, 3) + [tackle(199, 1), tackle(198, 1, x=40.0)]),
                           (2, 2, 3, passes(200, 4, 3) + passes(230, 5, 3, x=90.0) + [tackle(299, 2)])])
    tables = load.matches, load.match_events
    assert {r["team"]: r["opp_passes"] for r in pressing.opponent_passes(*tables).collect() if r["opp_passes"]} == {"T1": 40, "T2": 4}
    assert {r["team"]: r["def_actions"] for r in pressing.defensive_actions(*tables).collect() if r["def_actions"]} == {"T1": 1, "T2": 1}
    assert {r["team"]: r["matches"] for r in pressing.matches_played(load.matches).collect()} == {"T1": 1, "T2": 1, "T3": 2}
    # The average over all four team-matches is 11; team 3's other match had 4 and 40 passes.
    adjusted = {r["team"]: r["adjusted_ppda"] for r in pressing.opponent_adjusted_ppda(*tables).collect()}
    assert adjusted == {"T1": pytest.approx(40 * 11 / 4), "T2": pytest.approx(4 * 11 / 40)}


def shot(n: int, player: int, outcome: str = "Saved", kind: str = "Open Play", xg: float | None = 0.25, period: int = 1) -> dict:
    info = {"outcome": {"name": outcome}, "type": {"name": kind}, "body_part": {"name": "Head"}, "end_location": [120.0, 40.0]}
    return event(n, n, "Shot", period=period, player=player, location=[108.0, 40.0], play_pattern={"name": "Regular Play"}, shot=info | ({} if xg is None else {"provider_xg": xg}))


def test_shots_are_selected_and_summed_by_player(spark):
    load = load_of(spark, [(1, 1, 2, [shot(1, 101, "Goal"), shot(2, 101), shot(3, 102, "Goal", xg=0.5), shot(4, 102, kind="Penalty"),
                                      shot(5, 999), shot(6, 103, period=5), shot(7, 103, xg=0.125)])])
    modelled = shots.modelled_shots(load.match_events, load.lineups)
    features = shots.shot_features(modelled)
    assert [tuple(r) for r in shots.shot_totals(features).collect()] == [(4, 2)]
    assert sorted(tuple(r) for r in shots.player_finishing(features).select("player_name", "shots", "goals", "provider_xg", "goals_minus_provider_xg").collect()) == [
        ("P101", 2, 1, 0.5, 0.5), ("P102", 1, 1, 0.5, 0.5), ("P103", 1, 0, 0.125, -0.125)]
    sides = {r["team_id"]: (r["shots"], r["goals"], r["provider_xg"]) for r in shots.team_xg_by_match(load.matches, modelled).collect()}
    assert sides == {1: (4, 2, 1.125), 2: (0, 0, 0.0)}
    assert sorted(r["id"] for r in shots.select_shots(load.match_events, load.lineups).collect()) == [uid(i) for i in (1, 2, 3, 7)]


def test_top_finishers_order_ties_by_name_under_any_partitioning(spark):
    # Ten shots of 0.1 and one goal each: as doubles the sums would depend on their order.
    rows = [(name, 1.0 if i == 0 else 0.0, 0.1, 0.1) for name in ("C", "A", "B") for i in range(10)] + [("D", 1.0, 0.0, 0.0)]
    for parts in (1, 7):
        scored = spark.createDataFrame(rows, "player_name string, label double, our_xg double, provider_xg double").repartition(parts)
        assert [tuple(r)[::5] for r in shots.top_finishers(scored).collect()] == [("A", 0.0), ("B", 0.0), ("C", 0.0)]


def test_season_report_counts_each_listed_match_once(spark):
    feeds = make_feeds(
        spark, matches=[match_row(m, at(0)) for m in (1, 2, 3)] + [match_row(1, at(3))], lineups=standard_lineups(1, at(5)),
        events=event_rows(1, at(10), passes(1, 3, 1)), files=[file_row("events", 1, at(10)), file_row("events", 2, at(10))])
    load = build_load(feeds)
    found = season_load_report(feeds, load.matches, load.match_events).collect()
    assert [r.asDict() for r in found] == [{"competition_id": 10, "season_id": 100, "listed": 3, "loaded": 1, "rejected": 1, "unloadable": 1, "events": 3}]


def test_scorecards_count_the_failing_rows_of_each_check(spark):
    faulty = [
        event(1, 1, "Foul Committed", player=101, foul_committed={"card": {"name": "Red Card"}}), event(2, 2, "Pass", player=101),
        event(3, 3, "Pass", player=112), event(4, 4, "Substitution", player=102, substitution={"replacement": {"id": 112}}),
        event(5, 5, "Pass", player=102),
        event(6, 6, "Pass", player=103, **{"pass": {"recipient": {"id": 201}}}), event(7, 7, "Pass", player=103, **{"pass": {"recipient": {"id": 999}}}),
        event(8, 8, "Shot", player=103, location=[121.5, 1.0], shot={"outcome": {"name": "Goal"}}),
        event(9, 9, "Pass", related_events=[uid(77), uid(77), uid(8)]),
        event(10, 10, "Pass", ts="00:00:10.000"), event(11, 11, "Pass", ts="00:00:00.500")]
    load = load_of(spark, [(1, 1, 2, faulty), (2, 1, 2, passes(50, 2, 1)), (3, 1, 2, [])])
    card = checks.match_quality_scorecard(load.matches, load.lineups, load.match_events)
    none = (0,) * 9
    assert {r[0]: tuple(r)[1:] for r in card.collect()} == {1: (1, 1, 2, 2, 1, 2, 1, 1, 8), 2: none, 3: none}

    names = [(10, 101, "Land", "Cup", "male", False, False, "2025", at(0), None)]
    seasons = checks.season_quality_scorecard(load.matches, card, make_feeds(spark, catalog=names * 2).catalog)
    assert {tuple(r) for r in seasons.collect()} == {(10, 101, "Cup", "2025", 2, 1, 1, 1, 2, 2, 1, 2, 1, 1), (10, 100, None, None, 1, 0, *none[:8])}
    resets = checks.clock_resets_by_competition(load.matches, checks.time_goes_backwards(load.match_events))
    assert {tuple(r) for r in resets.collect()} == {(10, 101, 2, 1, 1, 1), (10, 100, 1, 0, 0, 0)}


def test_scorecard_agrees_with_the_checks(spark, loaded):
    matches, lineups, events, _ = loaded
    expected = {r["match_id"]: dict.fromkeys(CHECK_NAMES, 0) for r in matches.collect()}
    for name, failing in checks.run_checks(matches, lineups, events).items():
        for match_id, count in failing.groupBy("match_id").count().collect():
            expected[match_id][name] = count
    found = [r.asDict() for r in checks.match_quality_scorecard(matches, lineups, events).collect()]
    assert len(found) == len(expected)
    assert {r["match_id"]: {name: r[name] for name in CHECK_NAMES} for r in found} == expected


def test_pressing_by_half_and_by_season(spark):
    second_half = [{**e, "period": 2} for e in passes(120, 4, 1) + [tackle(130, 2)]]
    load = load_of(spark, [(1, 1, 2, passes(101, 6, 1) + [tackle(110, 2), tackle(111, 2)] + second_half),
                           (2, 1, 2, passes(201, 5, 1) + [tackle(210, 2), tackle(211, 1)])])
    halves = pressing.ppda_by_half(load.matches, load.match_events).collect()
    assert {(r["team"], r["period"]): (r["opp_passes"], r["def_actions"], float(r["ppda"])) for r in halves} == {
        ("T2", 1): (11, 3, 3.67), ("T2", 2): (4, 1, 4.0)}
    seasons = pressing.ppda_by_team_season(load.matches, load.match_events).collect()
    assert {(r["season_id"], r["team_id"]): (r["matches"], r["opp_passes"], r["def_actions"], r["ppda"] and float(r["ppda"])) for r in seasons} == {
        (101, 1): (1, 0, 0, None), (101, 2): (1, 10, 3, 3.33), (100, 1): (1, 0, 1, 0.0), (100, 2): (1, 5, 1, 5.0)}


def test_each_shot_is_excluded_for_its_first_reason(spark):
    taken = [shot(1, 101, period=5), shot(2, 101), shot(3, 101, kind="Penalty"), shot(4, 999), shot(5, 101, xg=None), shot(6, 101), shot(7, 101)]
    del taken[1]["shot"]["type"]
    load = load_of(spark, [(1, 1, 2, taken)])
    assert {r["reason"]: r["shots"] for r in shots.shot_exclusions(load.match_events, load.lineups).collect()} == {
        "shootout": 1, "no shot type": 1, "penalty": 1, "shooter not in line-up": 1, "missing value": 1, "modelled": 2}


def test_downloads_are_planned_for_the_files_that_a_season_lacks(spark):
    season = (10, 100, "Land", "Cup", "male", False, False, "2024", at(0), None)
    feeds = make_feeds(spark, matches=[match_row(m, at(m), comp=(10, s)) for m, s in ((1, 100), (2, 100), (2, 100), (3, 101))], catalog=[season],
                       files=[file_row("events", 1, at(5)), file_row("lineups", 1, at(5)), file_row("events", 2, at(5))])
    planned = lambda *names: [tuple(r) for r in catalog.plan_downloads(feeds.catalog, feeds.match_feed, feeds.feed_files, *names).collect()]
    assert planned("Cup", "2024") == [("lineups/2.json", "lineups", 2)]
    assert planned("Cup", "2023") == []
