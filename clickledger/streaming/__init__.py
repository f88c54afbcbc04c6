"""Structured Streaming jobs over the access-log topic."""

from clickledger.streaming.click_stats import (click_store_totals, microbatch_deltas,
                                               preview_rows, rejected_lines, start_click_stats)

__all__ = ["start_click_stats", "click_store_totals", "microbatch_deltas", "preview_rows",
           "rejected_lines"]
