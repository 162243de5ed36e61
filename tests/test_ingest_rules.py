"""Load rules on small hand-built feeds: normalization, the gate, upserts and fetch selection."""

import json
from decimal import Decimal

from tests.feeds_builder import (
    at, event, event_rows, file_row, make_feeds, match_row, one_match, standard_lineups, uid,
)
from touchline.operators.ingest import build_load, load_report, loaded_report


def _events(load):
    return {r["idx"]: r for r in load.match_events.collect()}


def test_locations_end_locations_cards_and_ids(spark):
    evs = [
        event(1, 1, "Pass", player=101),                                   # no location
        event(2, 2, "Pass", player=101, location=[]),                      # empty location
        event(3, 3, "Pass", player=101, location=[1, 2, 3],
              **{"pass": {"end_location": [10, 20]}, "carry": {"end_location": [30, 40]}}),
        event(4, 4, "Carry", player=101, location=[120.004, 80.005], carry={"end_location": [5.5, 6.5]}),
        event(5, 5, "Foul Committed", player=101, location=[60, 40],
              foul_committed={"card": {"name": "Red Card"}}, bad_behaviour={"card": {"name": "Yellow Card"}}),
        event(6, 6, "Shot", player=101, location=[108, 40], related_events=[uid(5).upper()],
              shot={"provider_xg": 0.1234567, "end_location": [120, 38, 1],
                    "outcome": {"name": "Goal"}, "first_time": True}),
        event(7, 7, "Pass", player=101, location=[50, 50], play_pattern=None),
    ]
    evs[5]["id"] = uid(6).upper()
    L = build_load(one_match(spark, 1, evs))
    e = _events(L)
    assert e[1]["x"] is None and e[1]["y"] is None
    assert e[2]["x"] is None and e[2]["y"] is None
    assert (e[3]["x"], e[3]["y"], e[3]["end_x"], e[3]["end_y"]) == (Decimal("1.00"), Decimal("2.00"),
                                                                   Decimal("10.00"), Decimal("20.00"))
    assert (e[4]["x"], e[4]["y"]) == (Decimal("120.00"), Decimal("80.01"))
    assert e[5]["card"] == "Red Card"
    assert e[6]["id"] == uid(6) and list(e[6]["related_events"]) == [uid(5)]
    assert e[6]["shot_xg"] == Decimal("0.12346") and e[6]["first_time"] is True
    assert e[6]["end_x"] == Decimal("120.00")
    assert list(e[1]["related_events"]) == [] and e[1]["under_pressure"] is False
    assert e[7]["play_pattern"] is None and e[7]["first_time"] is None
    assert json.loads(e[3]["raw"])["location"] == [1, 2, 3]
    assert e[3]["ts"].total_seconds() == 1.0


def test_quarantine_reasons_and_rejection(spark):
    bad = [
        event(1, 1, "Pass"),
        '{"id": "truncated',                                              # made-up malformed body
        {k: v for k, v in event(3, 3, "Pass").items() if k != "index"},  # missing index
        {**event(4, 4, "Pass"), "id": "not-a-uuid"},
        {**event(5, 5, "Pass"), "timestamp": "1:02:03"},
        event(6, 6, "Pass"),
        {**event(7, 6, "Pass")},                                         # repeats index 6
    ]
    feeds = one_match(spark, 1, bad)
    L = build_load(feeds)
    got = sorted((r["element"], r["reason"]) for r in L.quarantine.collect())
    assert got == [(1, "malformed"), (2, "missing field"), (3, "bad id"), (4, "bad timestamp"),
                   (5, "duplicate index"), (6, "duplicate index")]
    assert [(r["reason"], r["bad_rows"]) for r in L.rejected.collect()] == [("bad event rows", 6)]
    assert L.matches.count() == 0 and L.match_events.count() == 0 and L.lineups.count() == 0


def test_duplicate_id_across_matches_rejects_both(spark):
    a = one_match(spark, 1, [event(1, 1, "Pass")])
    b_events = event_rows(2, at(10), [event(1, 1, "Pass")])
    feeds = make_feeds(
        spark,
        matches=[match_row(1, at(0)), match_row(2, at(0))],
        lineups=standard_lineups(1, at(5)) + standard_lineups(2, at(5)),
        events=a.event_feed.collect() + b_events,
        files=[file_row("events", 1, at(10)), file_row("events", 2, at(10)),
               file_row("lineups", 1, at(5)), file_row("lineups", 2, at(5))])
    L = build_load(feeds)
    assert sorted((r["match_id"], r["reason"]) for r in L.quarantine.collect()) == [
        (1, "duplicate id"), (2, "duplicate id")]
    assert L.loaded_ids.count() == 0


def test_latest_fetch_wins_and_empty_file_clears(spark):
    first = event_rows(1, at(10), [event(1, 1, "Pass"), event(2, 2, "Pass")])
    second = event_rows(1, at(20), [event(1, 1, "Pass")])
    repeated = second + second                                            # the same fetch recorded twice
    feeds = make_feeds(
        spark,
        matches=[match_row(1, at(0)), match_row(2, at(0))],
        lineups=standard_lineups(1, at(5)) + standard_lineups(2, at(5)),
        events=first + repeated + event_rows(2, at(10), [event(9, 1, "Pass")]),
        files=[file_row("events", 1, at(10)), file_row("events", 1, at(20)),
               file_row("events", 2, at(10)), file_row("events", 2, at(30), size=2),
               file_row("lineups", 1, at(5)), file_row("lineups", 2, at(5))])
    L = build_load(feeds)
    assert {r["match_id"]: r["events"] for r in loaded_report(L.matches, L.match_events).collect()} == {1: 1, 2: 0}


def test_gate_line_up_rules_and_unloadable(spark):
    feeds = make_feeds(
        spark,
        matches=[match_row(1, at(0)), match_row(2, at(0)), match_row(3, at(0))],
        lineups=(standard_lineups(2, at(5))
                 + [(2, "lineups/2.json", at(6), 1, "Team 1", [(101, "A", None, 1, None), (101, "A", None, 1, None)]),
                    (2, "lineups/2.json", at(6), 2, "Team 2", [(201, "B", None, None, None)])]),
        events=event_rows(1, at(10), [event(1, 1, "Pass")]) + event_rows(2, at(10), [event(2, 1, "Pass")]),
        files=[file_row("events", 1, at(10)), file_row("events", 2, at(10))])
    L = build_load(feeds)
    assert sorted((r["match_id"], r["reason"], r["bad_rows"]) for r in L.rejected.collect()) == [
        (1, "no line-up", 0), (2, "repeated player", 1)]
    rep = load_report(feeds, L.matches, L.lineups, L.match_events, L.rejected).collect()[0].asDict()
    assert rep == {"matches": 0, "events": 0, "lineup_rows": 0, "rejected_matches": 2, "unloadable_matches": 1}


def test_upsert_keeps_first_names_and_takes_last_scores(spark):
    feeds = make_feeds(
        spark,
        matches=[match_row(1, at(0), home=(1, "Home FC"), score=(1, 0), stage="Group Stage"),
                 match_row(1, at(3), home=(1, "HOME FC "), score=(2, 1), stage=None, date="2024-02-02"),
                 match_row(1, at(3), home=(1, "HOME FC "), score=(2, 1), stage=None, date="2024-02-02")],
        lineups=standard_lineups(1, at(5)),
        events=event_rows(1, at(10), [event(1, 1, "Pass")]),
        files=[file_row("events", 1, at(10))])
    m = build_load(feeds).matches.collect()[0]
    assert (m["home_team"], m["home_score"], m["away_score"], m["stage"], str(m["match_date"])) == (
        "Home FC", 2, 1, None, "2024-01-01")


def test_load_report_of_empty_feeds(spark):
    feeds = make_feeds(spark)
    L = build_load(feeds)
    rep = load_report(feeds, L.matches, L.lineups, L.match_events, L.rejected).collect()
    assert [r.asDict() for r in rep] == [{"matches": 0, "events": 0, "lineup_rows": 0, "rejected_matches": 0,
                                          "unloadable_matches": 0}]


def test_audit_against_raw_finds_exactly_the_edited_values(spark):
    from pyspark.sql import functions as F

    from touchline.operators.constraints import audit_against_raw

    evs = [event(1, 1, "Pass", player=101, location=[10, 20]), event(2, 2, "Shot", player=101, location=[100, 40],
                                                                   shot={"provider_xg": 0.25})]
    ev = build_load(one_match(spark, 1, evs)).match_events
    assert audit_against_raw(ev).count() == 0
    # Hand-edit two stored values of one row; the audit must report exactly those two.
    edited = ev.withColumn("x", F.when(F.col("idx") == 2, F.lit(99).cast("decimal(5,2)")).otherwise(F.col("x"))) \
               .withColumn("type", F.when(F.col("idx") == 2, F.lit("Pass")).otherwise(F.col("type")))
    got = sorted((r["id"], r["column_name"], r["stored_value"], r["raw_value"]) for r in audit_against_raw(edited).collect())
    assert got == [(uid(2), "type", "Pass", "Shot"), (uid(2), "x", "99.00", "100.00")]


def test_raw_field_and_sql_views(spark):
    from pyspark.sql import functions as F

    from tests.conftest import data_dir
    from touchline.functions.events import raw_field
    from touchline.plans.validation import register_views

    ev = build_load(one_match(spark, 1, [event(1, 1, "Pass", **{"pass": {"type": {"name": "Corner"}}})])).match_events
    row = ev.select(raw_field(F.col("raw"), "$.pass.type.name").alias("t"),
                    raw_field(F.col("raw"), "$.index", "int").alias("i")).collect()[0]
    assert (row["t"], row["i"]) == ("Corner", 1)
    names = register_views(spark, data_dir("sf0.001"))
    assert "qa_summary" in names
    assert spark.sql("SELECT count(*) FROM qa_summary").collect()[0][0] == 8
    assert spark.sql("SELECT count(*) FROM match_events").collect()[0][0] > 0


def test_a_load_keeps_the_bodies_of_suspect_rows_only(spark):
    cut_off = '{"id": "made up for the test'
    feeds = one_match(spark, 1, [event(1, 1, "Pass"), event(2, 2, "Pass"), event(2, 3, "Pass"), event(4, 4, "Pass"), event(5, 4, "Pass"), cut_off])
    kept = []
    load = build_load(feeds, pin=lambda df: kept.append(df) or df)
    assert [sorted(r["element"] for r in df.collect()) for df in kept if "body" in df.columns] == []
    assert sorted((r["element"], r["reason"]) for r in load.quarantine.collect()) == [
        (1, "duplicate id"), (2, "duplicate id"), (3, "duplicate index"), (4, "duplicate index"), (5, "malformed")]


def test_matches_that_share_all_their_ids_are_refused_without_keeping_bodies(spark):
    events, kept = [event(n, n, "Pass") for n in range(1, 4)], []
    feeds = make_feeds(spark, matches=[match_row(m, at(0)) for m in (1, 2)], lineups=standard_lineups(1, at(5)) + standard_lineups(2, at(5)),
                       events=[row for m in (1, 2) for row in event_rows(m, at(10), events) * 2],
                       files=[file_row(kind, m, at(10)) for m in (1, 2) for kind in ("events", "lineups")])
    load = build_load(feeds, pin=lambda df: kept.append(df) or df)
    assert not [df.columns for df in kept if "body" in df.columns]
    assert sorted((r["match_id"], r["element"], r["reason"], json.loads(r["body"])["id"]) for r in load.quarantine.collect()) == [
        (m, n - 1, "duplicate id", uid(n)) for m in (1, 2) for n in range(1, 4)]
    assert sorted(tuple(r) for r in load.rejected.collect()) == [(1, "bad event rows", 3), (2, "bad event rows", 3)]
