"""Which fields the provider sends in its events."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.events import is_json_object
from touchline.operators.ingest import current_event_rows, file_fetches, first_seasons, latest_fetch

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
KEYS = ["competition_id", "season_id", "event_type", "path", "kind"]


def fields(event: dict) -> set[tuple[str, str]]:
    """Path and kind of every value inside an event; a step into an array adds ``[]`` to the path."""
    found, left = set(), [(key, value) for key, value in event.items()]
    while left:
        path, value = left.pop()
        found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            left += [(f"{path}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def event_field_inventory(match_feed: DataFrame, event_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Events with each field, per competition-season, event type, path and kind of value.

    Covers the current events of listed matches, those of rejected matches included. Bodies are read once and counted
    where they lie; only the counts are shuffled on.
    """
    seasons = first_seasons(match_feed)
    latest = latest_fetch(file_fetches(feed_files, "events")).join(seasons, "match_id", "left_semi")
    bodies = current_event_rows(event_feed, latest).where(is_json_object(F.col("body"))).join(seasons, "match_id").select("competition_id", "season_id", "body")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for competition, season, body in zip(*(column.to_pylist() for column in batch.columns)):
                event = json.loads(body, strict=False)
                kind = event.get("type")
                name = kind.get("name") if isinstance(kind, dict) else None
                found.update((competition, season, name if isinstance(name, str) else None, *field) for field in fields(event))
            rows = [dict(zip(KEYS, key), events=n) for key, n in found.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([(k, pa.int64() if k.endswith("_id") else pa.string()) for k in KEYS] + [("events", pa.int64())]))

    counted = bodies.mapInArrow(count, "competition_id long, season_id long, event_type string, path string, kind string, events long")
    return counted.groupBy(*KEYS).agg(F.sum("events").alias("events"))
