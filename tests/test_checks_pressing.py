"""Check and PPDA boundary cases on hand-built matches (all events made up)."""

from decimal import Decimal

from tests.feeds_builder import event, one_match, uid
from touchline.operators import checks as ck
from touchline.operators import pressing as pr
from touchline.operators.ingest import build_load


def _load(spark, events, score=(0, 0)):
    L = build_load(one_match(spark, 1, events, score=score))
    return L.matches, L.lineups, L.match_events


def test_goal_mismatch_counts_own_goals_and_skips_shootout(spark):
    evs = [event(1, 1, "Shot", team=1, player=101, shot={"outcome": {"name": "Goal"}}),
           event(2, 2, "Own Goal For", team=1),
           event(3, 3, "Shot", period=5, team=1, player=101, shot={"outcome": {"name": "Goal"}})]
    m, _, e = _load(spark, evs, score=(2, 0))
    assert ck.goal_mismatch(m, e).count() == 0
    m, _, e = _load(spark, evs, score=(3, 0))
    assert [r["home_from_events"] for r in ck.goal_mismatch(m, e).collect()] == [2]


def test_red_card_pairs_and_exemptions(spark):
    evs = [event(1, 1, "Foul Committed", player=101, foul_committed={"card": {"name": "Red Card"}}),
           event(2, 2, "Bad Behaviour", player=101, bad_behaviour={"card": {"name": "Second Yellow"}}),
           event(3, 3, "Pass", player=101),
           event(4, 4, "Player Off", player=101)]
    _, _, e = _load(spark, evs)
    rows = ck.events_after_red_card(e).collect()
    assert sorted((r["card"], r["idx"]) for r in rows) == [("Red Card", 3), ("Second Yellow", 3)]


def test_substitution_window(spark):
    evs = [event(1, 1, "Pass", player=112),
           event(2, 2, "Bad Behaviour", player=112),
           event(3, 3, "Substitution", player=101, substitution={"replacement": {"id": 112}}),
           event(4, 4, "Player Off", player=101)]
    _, _, e = _load(spark, evs)
    got = sorted((r["issue"], r["player_id"], r["type"]) for r in ck.events_outside_sub_window(e).collect())
    assert got == [("after going off", 101, "Player Off"), ("before coming on", 112, "Pass")]


def test_pass_recipient_null_safe(spark):
    evs = [event(1, 1, "Pass", team=1, player=101, **{"pass": {"recipient": {"id": 201}}}),   # opponent
           event(2, 2, "Pass", team=1, player=101, **{"pass": {"recipient": {"id": 999}}}),   # in no line-up
           event(3, 3, "Pass", team=1, player=101),                                          # no recipient
           event(4, 4, "Pass", team=None, player=101, **{"pass": {"recipient": {"id": 999}}}),
           event(5, 5, "Pass", team=1, player=101, **{"pass": {"recipient": {"id": 102}}})]
    _, lu, e = _load(spark, evs)
    got = sorted((r["idx"], r["recipient_team_id"]) for r in ck.bad_pass_recipient(e, lu).collect())
    assert got == [(1, 2), (2, None)]


def test_bounds_links_and_incomplete_shots(spark):
    evs = [event(1, 1, "Pass", location=[120, 80]),
           event(2, 2, "Pass", location=[120.004, 0]),
           event(3, 3, "Pass", location=[120.01, 0]),
           event(4, 4, "Carry", carry={"end_location": [10, 81]}),
           event(5, 5, "Pass", related_events=[uid(5), uid(99)]),
           event(6, 6, "Shot", location=[100, 40], shot={"provider_xg": 0.1, "outcome": {"name": "Saved"}}),
           event(7, 7, "Shot", location=[100, 40], shot={"outcome": {"name": "Saved"}})]
    _, _, e = _load(spark, evs)
    assert sorted(r["idx"] for r in ck.location_out_of_bounds(e).collect()) == [3, 4]
    assert [(r["idx"], r["related_id"]) for r in ck.broken_related_events(e).collect()] == [(5, uid(99))]
    assert [r["idx"] for r in ck.incomplete_shots(e).collect()] == [7]


def test_time_goes_backwards_tolerance_and_repair(spark):
    evs = [event(1, 1, "Pass", ts="00:01:40.000"),
           event(2, 2, "Pass", ts="00:00:00.000"),                 # back 100 s: flagged
           event(3, 3, "Pass", ts="00:00:01.000", related_events=[uid(1)]),
           event(4, 4, "Pass", ts="00:01:42.000"),
           event(5, 5, "Pass", ts="00:01:41.000"),                 # back exactly 1.000 s: passes
           event(6, 6, "Pass", ts="00:01:39.999"),                 # back 1.001 s: flagged
           event(7, 7, "Pass", period=2, ts="00:00:00.000")]       # new period starts at zero
    _, _, e = _load(spark, evs)
    assert sorted(r["idx"] for r in ck.time_goes_backwards(e).collect()) == [2, 6]
    rep = {r["idx"]: r for r in ck.repair_timestamps(e).collect()}
    assert rep[2]["lower_ts"].total_seconds() == 100 and rep[2]["upper_ts"].total_seconds() == 1
    assert rep[6]["upper_ts"] is None and rep[6]["corrected_ts"] == rep[6]["lower_ts"]


def test_qa_summary_of_empty_tables(spark):
    m, lu, e = _load(spark, [event(1, 1, "Pass")])
    empty = {k: v.limit(0) for k, v in ck.run_checks(m.limit(0), lu.limit(0), e.limit(0)).items()}
    rows = ck.qa_summary(empty).collect()
    assert [r["check_name"] for r in rows] == [f"{i + 1} {n}" for i, n in enumerate(
        ["goal_mismatch", "events_after_red_card", "events_outside_sub_window", "bad_pass_recipient",
         "location_out_of_bounds", "broken_related_events", "time_goes_backwards", "incomplete_shots"])]
    assert all(r["failures"] == 0 for r in rows)


def test_ppda_zones_types_and_rounding(spark):
    evs = [
        event(1, 1, "Pass", team=2, location=[71.99, 10]),
        event(2, 2, "Pass", team=2, location=[72, 10]),
        event(3, 3, "Pass", team=2, location=[10, 10], **{"pass": {"type": {"name": "Corner"}}}),
        event(4, 4, "Pass", team=2, location=[10, 10], **{"pass": {"outcome": {"name": "Incomplete"}}}),
        event(5, 5, "Pass", team=2, period=5, location=[10, 10]),
        event(6, 6, "Interception", team=1, location=[48, 10]),
        event(7, 7, "Interception", team=1, location=[48.01, 10]),
        event(8, 8, "Duel", team=1, location=[60, 10], duel={"type": {"name": "Aerial Lost"}}),
        event(9, 9, "Duel", team=1, location=[60, 10], duel={"type": {"name": "Tackle"}}),
    ]
    m, _, e = _load(spark, evs)
    got = {r["team"]: (r["opp_passes"], r["def_actions"], r["ppda"]) for r in pr.team_ppda(m, e).collect()}
    assert got == {"Home FC": (2, 2, Decimal("1.00"))}
    per_match = {r["team_id"]: r["ppda"] for r in pr.match_ppda(m, e).collect()}
    assert per_match == {1: Decimal("1.00"), 2: None}


def test_ppda_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (2, 3), (5, 0)], "p bigint, d bigint")
    got = [r[0] for r in df.select(pr.ppda_ratio(df.p, df.d)).collect()]
    assert got == [Decimal("1.01"), Decimal("0.13"), Decimal("0.67"), None]


def test_ranking_ties_share_rank(spark):
    rows = [("A", Decimal("1.00")), ("B", Decimal("1.00")), ("C", Decimal("2.00"))]
    df = spark.createDataFrame(rows, "team string, ppda decimal(12,2)")
    got = {r["team"]: (r["rank"], r["most_intense"], r["least_intense"]) for r in pr.ppda_ranking(df, n=2).collect()}
    assert got == {"A": (1, True, True), "B": (1, True, False), "C": (3, False, True)}


def test_added_reports_are_consistent(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from touchline.operators import shots as sh
    from touchline.sources.feeds import Feeds

    feeds = Feeds.read(spark, data_dir("sf0.01"))
    L = build_load(feeds)
    modelled = sh.modelled_shots(L.match_events, L.lineups)
    fa = sh.xg_for_against(L.matches, modelled).agg(
        F.sum("shots_for"), F.sum("shots_against"), F.sum("goals_for"), F.sum("goals_against")).first()
    assert fa[0] == fa[1] == modelled.count() and fa[2] == fa[3]
    weeks = feeds.match_feed.groupBy("match_id").agg(F.max_by("match_week", "fetched_at").alias("match_week"))
    by_week = pr.ppda_by_matchweek(L.matches, L.match_events, weeks)
    totals = {r["team"]: (r["opp_passes"], r["def_actions"]) for r in pr.team_ppda(L.matches, L.match_events).collect()}
    summed = {}
    for r in by_week.collect():
        p, d = summed.get(r["team"], (0, 0))
        summed[r["team"]] = (p + r["opp_passes"], d + r["def_actions"])
    for team, (p, d) in summed.items():
        assert p <= totals[team][0] and d <= totals[team][1]


def test_time_jumps_match_a_replay(spark):
    from tests.conftest import data_dir
    from touchline.sources.feeds import Feeds

    ev = build_load(Feeds.read(spark, data_dir("sf0.1"))).match_events.select(
        "match_id", "period", "idx", "type", "ts", "id", "related_events").checkpoint()
    periods = {}
    for r in sorted(ev.collect(), key=lambda r: r["idx"]):
        periods.setdefault((r["match_id"], r["period"]), []).append(r)
    want = []
    for rows in periods.values():
        back = [i > 0 and (rows[i - 1]["ts"] - r["ts"]).total_seconds() > 1 for i, r in enumerate(rows)]
        for i, r in enumerate(rows):
            if back[i]:
                linked = [q["ts"] for q in rows[:i] if q["id"] in r["related_events"]]
                upper = next((q["ts"] for q, jump in zip(rows[i + 1:], back[i + 1:]) if not jump), None)
                want.append((r["match_id"], r["idx"], rows[i - 1]["ts"], linked[-1] if linked else rows[i - 1]["ts"], upper))
    found = {(r["match_id"], r["idx"]): r["prev_ts"] for r in ck.time_goes_backwards(ev).collect()}
    assert found == {(m, i): prev for m, i, prev, *_ in want} and want
    repaired = {(r["match_id"], r["idx"], r["lower_ts"], r["upper_ts"]) for r in ck.repair_timestamps(ev).collect()}
    assert repaired == {(m, i, lower, upper) for m, i, _, lower, upper in want}
