"""Queries that SQL can state directly agree with DuckDB running that SQL over the same tables."""

import duckdb
import pytest

from tests.conftest import data_dir
from touchline.operators.constraints import ORPHAN_ROWS_SQL
from touchline.operators.ingest import LOADABLE_MATCHES_SQL
from touchline.plans import loading
from touchline.sources.catalog import LIST_COMPETITIONS_SQL, MISSING_FILES_SQL, RESOLVE_COMPETITION_SQL

TABLES = ["competition_catalog", "match_feed", "lineup_feed", "event_feed", "feed_files"]
CASES = [
    (loading.list_competitions, LIST_COMPETITIONS_SQL, True),
    (loading.resolve_competition, RESOLVE_COMPETITION_SQL, False),
    (loading.missing_files, MISSING_FILES_SQL, False),
    (loading.loadable_matches, LOADABLE_MATCHES_SQL, False),
    (loading.orphan_rows, ORPHAN_ROWS_SQL, False),
]


def duck(root, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES)
def test_matches_sql(spark, folder, fn, sql, ordered):
    root = data_dir(folder)
    got = [tuple(r) for r in fn(spark, root).collect()]
    want = duck(root, sql)
    assert (got if ordered else sorted(got)) == (want if ordered else sorted(want))


def test_resolve_existing_season(spark):
    root = data_dir("sf0.01")
    got = loading.resolve_competition(spark, root, "Astral Premier División", "2007/2008").collect()
    assert [tuple(r) for r in got] == [(11, 74)]
    assert loading.resolve_competition(spark, root, "astral premier división", "2007/2008").count() == 0
