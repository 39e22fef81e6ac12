"""Shared column expressions: rounding, guarded ratios, percentile ranks, item tags."""

from ledgerlens.functions.exprs import (avg_tie_rank_pct, dbl, month_name, r1, ratio,
                                        ratio_or_zero, rank_window_filter)
from ledgerlens.functions.items import sized_items, split_sizes, standalone, tag_items

__all__ = ["avg_tie_rank_pct", "dbl", "month_name", "r1", "ratio", "ratio_or_zero",
           "rank_window_filter", "sized_items", "split_sizes", "standalone",
           "tag_items"]
