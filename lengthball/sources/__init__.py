"""Reading the feed and lookups, and publishing result tables."""

from lengthball.sources.schemas import (
    DELIVERIES, BATTER_AVERAGES, VENUE_DETAILS, RATING_COLUMNS, conform,
)
from lengthball.sources.readers import (
    read_table, read_deliveries, read_batter_averages, read_venue_details,
    read_csv_table, Inputs, load_inputs,
)
from lengthball.sources.tables import TableStore, shared_dir

__all__ = [
    "DELIVERIES", "BATTER_AVERAGES", "VENUE_DETAILS", "RATING_COLUMNS", "conform",
    "read_table", "read_deliveries", "read_batter_averages", "read_venue_details",
    "read_csv_table", "Inputs", "load_inputs", "TableStore", "shared_dir",
]
