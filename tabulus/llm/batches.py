"""Walking sorted rows inside a task, one group at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd


def sorted_groups(batches: Iterator[pd.DataFrame], keys: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Each run of rows with equal ``keys``, whole, from batches sorted by them.

    Only the run at the end of a batch is carried over, so memory holds one
    batch and one group.
    """
    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        if held and not (held[-1][keys].iloc[-1] == pdf[keys].iloc[0]).all():
            yield pd.concat(held, ignore_index=True)
            held = []
        change = np.zeros(len(pdf) - 1, bool)
        for k in keys:
            values = pdf[k].to_numpy()
            change |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist(), len(pdf)]
        for lo, hi in zip(edges, edges[1:]):
            part = pdf.iloc[lo:hi]
            if hi == len(pdf):
                held.append(part)
            elif held:
                yield pd.concat([*held, part], ignore_index=True)
                held = []
            else:
                yield part.reset_index(drop=True)
    if held:
        yield pd.concat(held, ignore_index=True)
