"""Feed readers, table sinks and shared work folders."""

from tarmac.sources.feeds import (
    FLIGHT_FEED_SCHEMA, CANCEL_FEED_SCHEMA, WEATHER_FEED_SCHEMA, AIRPORT_FEED_SCHEMA,
    SCENARIO_SCHEMA, FEED_SCHEMAS, feed_path, read_raw, read_feed, conform, MissingColumnError,
)
from tarmac.sources.sinks import replace_table, append_table, read_table, table_exists
from tarmac.sources.workdir import shared_dir, run_dir

__all__ = [
    "FLIGHT_FEED_SCHEMA", "CANCEL_FEED_SCHEMA", "WEATHER_FEED_SCHEMA", "AIRPORT_FEED_SCHEMA",
    "SCENARIO_SCHEMA", "FEED_SCHEMAS", "feed_path", "read_raw", "read_feed", "conform",
    "MissingColumnError", "replace_table", "append_table", "read_table", "table_exists",
    "shared_dir", "run_dir",
]
