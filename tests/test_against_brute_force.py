"""The Spark jobs agree with a row-by-row Python version on real feed folders (including odd rows)."""

from collections import Counter
from decimal import Decimal

import pytest

from tests import brute_force as bf
from tests.conftest import data_dir
from touchline.operators import checks as ck
from touchline.operators import pressing as pr
from touchline.operators.constraints import duplicate_keys, invalid_values
from touchline.operators.ingest import build_load, loaded_report
from touchline.sources.feeds import Feeds

FOLDERS = ["odd", "sf0.1"]


@pytest.fixture(scope="module", params=FOLDERS)
def both(request, spark):
    root = data_dir(request.param)
    load = build_load(Feeds.read(spark, root), pin=lambda df: df.checkpoint(eager=True))
    return load, bf.load(root), root


def test_loaded_matches_and_event_counts(both):
    load, ref, _ = both
    got = {r["match_id"]: r["events"] for r in loaded_report(load.matches, load.match_events).collect()}
    want = Counter(e["match_id"] for e in ref["events"])
    assert set(got) == ref["loaded"]
    assert got == {m: want.get(m, 0) for m in ref["loaded"]}


def test_quarantine_and_rejections(both):
    load, ref, _ = both
    got = sorted((r["match_id"], r["element"], r["reason"]) for r in load.quarantine.collect())
    assert got == sorted(ref["quarantine"])
    got_rej = sorted((r["match_id"], r["reason"], r["bad_rows"]) for r in load.rejected.collect())
    assert got_rej == sorted(ref["rejected"])


def test_matches_table(both):
    load, ref, _ = both
    got = {r["match_id"]: r.asDict() for r in load.matches.collect()}
    assert set(got) == set(ref["matches"])
    for m, want in ref["matches"].items():
        for k, v in want.items():
            assert got[m][k] == v, (m, k)


def test_lineups_table(both):
    load, ref, _ = both
    got = sorted((r["match_id"], r["team_id"], r["player_id"], r["player_name"], r["jersey"])
                 for r in load.lineups.collect())
    want = sorted((r["match_id"], r["team_id"], r["player_id"], r["player_name"], r["jersey"])
                  for r in ref["lineups"])
    assert got == want


def test_match_events_columns(both):
    load, ref, _ = both
    cols = ["id", "match_id", "idx", "period", "minute", "type", "team_id", "player_id", "x", "y", "end_x", "end_y",
            "under_pressure", "pass_recipient_id", "pass_type", "shot_outcome", "shot_type", "shot_xg", "first_time",
            "card", "duel_type", "replacement_id"]
    got = {r["id"]: r for r in load.match_events.select(*cols, "ts", "related_events").collect()}
    assert len(got) == len(ref["events"])
    for e in ref["events"]:
        r = got[e["id"]]
        for c in cols:
            assert r[c] == e[c], (e["id"], c, r[c], e[c])
        assert round(r["ts"].total_seconds() * 1000) == e["ts_ms"]
        assert list(r["related_events"]) == e["related"]


def test_checks(both, spark):
    load, ref, _ = both
    want = bf.checks(ref)
    got = ck.run_checks(load.matches, load.lineups, load.match_events)
    assert sorted(r["match_id"] for r in got["goal_mismatch"].collect()) == sorted(want["goal_mismatch"])
    assert Counter((r["match_id"], r["idx"]) for r in got["events_after_red_card"].collect()) == Counter(
        want["events_after_red_card"])
    assert got["events_outside_sub_window"].count() == len(want["events_outside_sub_window"])
    for name in ["bad_pass_recipient", "location_out_of_bounds", "incomplete_shots", "time_goes_backwards"]:
        assert sorted((r["match_id"], r["idx"]) for r in got[name].collect()) == sorted(want[name]), name
    assert Counter((r["match_id"], r["idx"], r["related_id"]) for r in got["broken_related_events"].collect()) == \
        Counter(want["broken_related_events"])
    summary = {r["check_name"]: r["failures"] for r in ck.qa_summary(got).collect()}
    assert len(summary) == 8
    assert summary["6 broken_related_events"] == len(want["broken_related_events"])


def test_team_ppda(both):
    load, ref, _ = both
    got = {r["team"]: (r["matches"], r["opp_passes"], r["def_actions"], r["ppda"])
           for r in pr.team_ppda(load.matches, load.match_events).collect()}
    assert got == bf.team_ppda(ref)
    assert all(isinstance(v[3], Decimal) for v in got.values())


def test_duplicate_keys(both, spark):
    load, _, root = both
    got = {(r["key_name"], r["key_value"]): r["occurrences"] for r in duplicate_keys(load).collect()}
    assert got == bf.duplicate_keys(root)


def test_invalid_values(both, spark):
    load, _, root = both
    feeds = Feeds.read(spark, root)
    got = Counter((r["table_name"], r["match_id"], r["element"], r["column_name"])
                  for r in invalid_values(feeds, load).collect())
    assert got == bf.invalid_values(root)
