"""Skew-aware windows, joins and medians that stay parallel when one key dominates a table.

A promoted URL, the placeholder car for cards without a link, or a best-selling model would each
bottleneck a standard window or join on one task. ``Groups`` detects these hot keys by sampling and
distributes their rows across tasks. Sampling only selects the execution path: both paths are exact.
"""

from lotwatch.skew.folds import greatest, least, nearest, total
from lotwatch.skew.groups import Groups, lookup, narrowed, numbered, stage_narrowed
from lotwatch.skew.hot_keys import broadcast_if_small

__all__ = [
    "Groups",
    "broadcast_if_small",
    "greatest",
    "least",
    "lookup",
    "narrowed",
    "nearest",
    "numbered",
    "stage_narrowed",
    "total",
]
