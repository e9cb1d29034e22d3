"""Keeping the cleaned feed, enrichment, phase impact and scorecards current
from a live feed with Structured Streaming."""

from lengthball.streaming.feed import (
    feed_stream, stream_upsert, stream_scorecard, stream_phase_impact, stream_enrich,
)

__all__ = ["feed_stream", "stream_upsert", "stream_scorecard", "stream_phase_impact", "stream_enrich"]
