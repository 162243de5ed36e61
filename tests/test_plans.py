"""Plan shape: no Cartesian products or nested-loop joins, no Python UDFs, pruned scans, every
window over event rows partitioned by match, and event bodies kept out of hash tables."""

import re

import pytest

from tests.conftest import data_dir
from touchline.operators import checks as ck
from touchline.operators import pressing as pr
from touchline.operators import shots as sh
from touchline.operators.constraints import duplicate_keys, invalid_values
from touchline.operators.ingest import build_load
from touchline.plans.ingest_job import FINISH, TABLE_KEYS
from touchline.plans.warehouse import PART
from touchline.sources.feeds import Feeds

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def load(spark):
    feeds = Feeds.read(spark, data_dir("sf0.001"))
    return feeds, build_load(feeds)


def outputs(feeds, L):
    checks = ck.run_checks(L.matches, L.lineups, L.match_events)
    yield from checks.items()
    yield "qa_summary", ck.qa_summary(checks)
    yield "repair_timestamps", ck.repair_timestamps(L.match_events)
    yield "team_ppda", pr.team_ppda(L.matches, L.match_events)
    yield "ppda_by_half", pr.ppda_by_half(L.matches, L.match_events)
    yield "shot_features", sh.shot_features(sh.modelled_shots(L.match_events, L.lineups))
    yield "quarantine", L.quarantine
    yield "duplicate_keys", duplicate_keys(L)
    yield "invalid_values", invalid_values(feeds, L)


def test_no_cartesian_products_or_python_udfs(load):
    feeds, L = load
    for name, df in outputs(feeds, L):
        plan = executed_plan(df)
        for bad in FORBIDDEN:
            assert bad not in plan, (name, bad)


def test_event_windows_are_partitioned_by_match(load):
    feeds, L = load
    for df in [ck.time_goes_backwards(L.match_events), ck.repair_timestamps(L.match_events)]:
        plan = executed_plan(df)
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow\b", line)]
        assert windows
        for line in windows:
            assert re.search(r"\], \[match_id#\d+L?, period#\d+", line), line


def test_scan_reads_only_needed_columns(load, spark):
    feeds, L = load
    df = pr.team_matches(L.matches)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "match_feed" in line]
    assert scans
    for line in scans:
        assert "kick_off" not in line and "referee" not in line


@pytest.mark.parametrize("table, sorts", [("match_events", 1), ("quarantine", 1)])
def test_copies_go_where_bodies_are_written_without_hashing_them(spark, table, sorts):
    rows = [(1, 0, '{"index": 1}'), (1, 0, '{"index": 1}'), (1, 0, '{"index": 2}'), (2, 0, None), (2, 0, None), (2, None, '{"index": 1}')]
    given = (spark.createDataFrame([(*row, None, None, "c1_s1_b1") for row in rows],
                                   f"match_id long, element long, body string, fetched_at timestamp, reason string, {PART} string")
             .repartition(PART))
    written = FINISH[table](given).sortWithinPartitions(PART, *TABLE_KEYS.get(table, []))
    plan = executed_plan(written).split("Initial Plan")[0]
    assert len(re.findall(r"\bSort \[", plan)) == sorts and "Aggregate" not in plan, plan
    body = "raw" if table == "match_events" else "body"
    assert sorted((r["match_id"], r[body] or "") for r in written.collect()) == [
        (1, '{"index": 1}'), (1, '{"index": 2}'), (2, ""), (2, '{"index": 1}')]
