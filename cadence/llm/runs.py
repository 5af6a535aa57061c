"""Sorted rows that reach a task in batches, regrouped so that equal keys stay together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches in which no run of equal ``key`` is cut; the rows must come sorted by it."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[key].to_numpy()
        cut = int(np.flatnonzero(values != values[-1])[-1]) + 1 if values[0] != values[-1] else 0
        if cut:
            yield rows.iloc[:cut]
        rest = rows.iloc[cut:]
    if rest is not None:
        yield rest
