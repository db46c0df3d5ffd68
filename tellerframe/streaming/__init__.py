"""Structured Streaming jobs that keep activity counts current as event files arrive."""

from tellerframe.streaming.counts import (
    atm_usage_stream,
    current_counts,
    feed_counts_stream,
    run_count_stream,
)

__all__ = ["atm_usage_stream", "current_counts", "feed_counts_stream", "run_count_stream"]
