import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from touchline.operators.ingest import build_load
from touchline.sources.feeds import Feeds


def data_dir(name: str) -> str:
    """A folder of feed tables under TEST_DATA_DIR (which holds sf0.001, sf0.01, sf0.1 and odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.driver.memory", "8g")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="module", params=["odd", "sf0.1"])
def loaded(request, spark):
    """Loaded matches, lineups and events, and the events of regular and extra time as dictionaries in match order."""
    load = build_load(Feeds.read(spark, data_dir(request.param)), pin=lambda df: df.checkpoint())
    events = load.match_events.checkpoint()
    rows = sorted((r.asDict() for r in events.drop("related_events").collect()), key=lambda r: (r["match_id"], r["idx"]))
    return load.matches.checkpoint(), load.lineups.checkpoint(), events, [r for r in rows if r["period"] < 5]
