"""A folder of provider JSON files, written from the feed tables, reads back as the same rows."""

import json
import os
import tempfile
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tests.feeds_builder import event, one_match
from touchline.operators.ingest import build_load
from touchline.plans import loading
from touchline.plans.ingest_job import lasting_dir
from touchline.plans.warehouse import Warehouse
from touchline.sources import json_files
from touchline.sources.feeds import Feeds


def _plain(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()
    raise TypeError(type(v))


def _stamp(path, t):
    ts = t.timestamp()
    os.utime(path, (ts, ts))


def write_mirror(feeds: Feeds, root: str) -> dict:
    """Write the latest fetch of every file in the provider's layout; return what was written."""
    written = {"events": {}, "lineups": {}, "matches": {}}
    cat = [r.asDict(recursive=True) for r in feeds.catalog.collect()]
    with open(os.path.join(root, "competitions.json"), "w") as f:
        json.dump(cat, f, default=_plain)
    by_file = defaultdict(lambda: defaultdict(dict))
    for r in feeds.match_feed.collect():
        d = r.asDict(recursive=True)
        by_file[d.pop("source_file")][d.pop("fetched_at")][d["match_id"]] = d
    for path, fetches in by_file.items():
        t = max(fetches)
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "w") as f:
            json.dump(list(fetches[t].values()), f, default=_plain)
        _stamp(os.path.join(root, path), t)
        written["matches"].update({m: d for m, d in fetches[t].items()})
    latest = {}
    for r in feeds.feed_files.collect():
        if r["kind"] in ("events", "lineups") and (r["path"] not in latest or r["fetched_at"] > latest[r["path"]]):
            latest[r["path"]] = r["fetched_at"]
    bodies = defaultdict(dict)
    for r in feeds.event_feed.collect():
        if latest.get(r["source_file"]) == r["fetched_at"]:
            bodies[r["source_file"]][r["element"]] = r["body"]
    teams = defaultdict(dict)
    for r in feeds.lineup_feed.collect():
        if latest.get(r["source_file"]) == r["fetched_at"]:
            d = r.asDict(recursive=True)
            teams[r["source_file"]][d["team_id"]] = {"team_id": d["team_id"], "team_name": d["team_name"],
                                                     "lineup": d["lineup"]}
    for path, t in latest.items():
        os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
        with open(os.path.join(root, path), "w") as f:
            if path.startswith("events/"):
                els = [bodies[path][i] for i in sorted(bodies[path])]
                f.write("[" + ",\n".join(els) + "]")
                written["events"][path] = els
            else:
                json.dump(list(teams[path].values()), f)
                written["lineups"][path] = teams[path]
        _stamp(os.path.join(root, path), t)
    return written


@pytest.fixture(scope="module")
def mirror(spark):
    feeds = Feeds.read(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root, write_mirror(feeds, root), feeds


def test_events_read_back_whole(spark, mirror):
    root, written, _ = mirror
    got = defaultdict(dict)
    for r in json_files.read_events(spark, root).collect():
        got[r["source_file"]][r["element"]] = r["body"]
    assert set(got) == {p for p, els in written["events"].items() if els}
    for path, els in written["events"].items():
        assert [json.loads(got[path][i]) for i in range(len(els))] == [json.loads(b) for b in els]


def test_matches_lineups_and_listing(spark, mirror):
    root, written, feeds = mirror
    ms = {r["match_id"]: r for r in json_files.read_matches(spark, root).collect()}
    assert set(ms) == set(written["matches"])
    for m, d in written["matches"].items():
        assert (ms[m]["home_score"], ms[m]["home_team"]["home_team_name"]) == (
            d["home_score"], d["home_team"]["home_team_name"])
    lu = json_files.read_lineups(spark, root).collect()
    assert sorted((r["source_file"], r["team_id"], len(r["lineup"])) for r in lu) == sorted(
        (p, t, len(e["lineup"])) for p, ts in written["lineups"].items() for t, e in ts.items())
    listing = {r["path"]: r for r in json_files.read_file_listing(spark, root).collect()}
    assert "competitions.json" in listing and listing["competitions.json"]["kind"] == "competitions"
    for path in written["events"]:
        assert listing[path]["kind"] == "events" and listing[path]["match_id"] == int(path[7:-5])
    assert json_files.read_competitions(spark, root).count() == feeds.catalog.count()


def test_load_from_mirror(spark, mirror):
    root, _, feeds = mirror
    from_files = build_load(json_files.read_mirror(spark, root))
    from_tables = build_load(feeds)
    cols = ["id", "match_id", "idx", "type", "x", "y", "shot_xg", "related_events"]
    assert sorted(tuple(r) for r in from_files.match_events.select(*cols).collect()) == \
        sorted(tuple(r) for r in from_tables.match_events.select(*cols).collect())


def test_a_folder_with_its_own_xg_name_is_loaded(spark, tmp_path):
    body = event(1, 1, "Shot", location=[110.0, 40.0], shot={"vendor_xg": 0.125, "outcome": {"name": "Saved"}})
    write_mirror(one_match(spark, 1, [body]), str(tmp_path))
    report = loading.ingest_json_files(spark, str(tmp_path), xg_key="vendor_xg")
    assert [(r["match_id"], r["events"]) for r in report.collect()] == [(1, 1)]
    warehouse = Warehouse(spark, lasting_dir(spark, "touchline-json", str(tmp_path)))
    assert [float(r["shot_xg"]) for r in warehouse.read("match_events").collect()] == [0.125]


def test_files_with_old_times_are_taken_in_later(spark, tmp_path):
    write_mirror(one_match(spark, 1, [event(1, 1, "Pass")]), str(tmp_path))
    events = tmp_path / "events" / "1.json"
    whole, first = events.read_text(), os.stat(events).st_mtime
    report = lambda: [(r["match_id"], r["events"]) for r in loading.ingest_json_files(spark, str(tmp_path)).collect()]
    assert report() == [(1, 1)]
    second = json.loads(whole) + [event(2, 2, "Pass")]
    events.write_text(json.dumps(second))
    os.utime(events, (first - 1000, first - 1000))
    assert report() == [(1, 2)]
    (listing,) = tmp_path.glob("matches/*/*.json")
    stamp = os.stat(listing).st_mtime
    listing.write_text("[]")
    os.utime(listing, (stamp - 1000, stamp - 1000))
    assert report() == []


def test_files_are_listed_by_folder_and_not_one_by_one(spark, tmp_path):
    for folder in ("events", "lineups", "matches/1"):
        (tmp_path / folder).mkdir(parents=True)
        for i in range(40):
            (tmp_path / folder / f"{i}.json").write_text("[]")
    (tmp_path / "competitions.json").write_text("[]")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        json_files.read_mirror(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Spark starts a job to list more than 32 paths.
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("listing")
