"""Example Python UDFs that recipes can call."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

STEP_SEPARATOR = ">"

# The trimmed mean drops 1 / TRIM_DIVISOR of the values from each tail.
TRIM_DIVISOR = 10


def strip_loops(paths: pd.Series) -> pd.Series:
    """Remove loops from each menu path: revisiting a step truncates the path back to that step."""
    return paths.map(_remove_path_loops, na_action="ignore")


def _remove_path_loops(path: str) -> str:
    positions: dict[str, int] = {}
    for step in filter(None, path.split(STEP_SEPARATOR)):
        position = positions.setdefault(step, len(positions))
        while len(positions) > position + 1:
            positions.popitem()
    return STEP_SEPARATOR.join(positions)


def trimmed_mean(values: pa.Array, frequencies: pa.Array) -> float:
    """Return the mean of a histogram, excluding the lowest and highest 10% of observations."""
    bin_values = np.asarray(values, float)
    sort_order = bin_values.argsort()
    counts = np.asarray(frequencies)[sort_order]
    cum_counts = counts.cumsum()
    lower_rank = cum_counts[-1] // TRIM_DIVISOR
    upper_rank = cum_counts[-1] - lower_rank
    weights = np.maximum(
        np.minimum(cum_counts, upper_rank)
        - np.maximum(cum_counts - counts, lower_rank),
        0,
    )
    return float(bin_values[sort_order] @ weights / (upper_rank - lower_rank))


def total_frequency(frequencies: pa.Array) -> int:
    """Return the number of observations in a histogram.

    This is a UDF because Spark cannot mix Python and built-in aggregates in one aggregation.
    """
    return int(np.asarray(frequencies).sum())
