"""Per-key state functions run by ``applyInPandasWithState``.

They are kept in this small module, which is registered for pickling by
value, so Python workers can run them without the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState


def count_url_views(key: tuple, chunks: Iterator[pd.DataFrame],
                     state: GroupState) -> Iterator[pd.DataFrame]:
    """Number one URL's new views after the views counted in earlier batches."""
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(chunks), ignore_index=True)
    rows = rows.sort_values(["batch_id", "__ms", "seq"], kind="mergesort")
    rows["views_counter"] = seen + np.arange(1, len(rows) + 1, dtype="int64")
    state.update((int(seen + len(rows)),))
    yield rows[["page_view_id", "user_id", "url", "event_time", "views_counter"]]


def keep_in_order(key: tuple, chunks: Iterator[pd.DataFrame],
                  state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a user's views whose event time is strictly later than every
    earlier-arriving view of the user; the state is the latest time seen."""
    latest = state.get[0] if state.exists else None
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="mergesort")
    times = rows["__micros"].to_numpy()
    # The latest time before each row, over this batch and all earlier ones.
    start = np.iinfo(np.int64).min if latest is None else latest
    before = np.maximum.accumulate(np.concatenate([[start], times]))
    keep = times > before[:-1]
    state.update((int(before[-1]),))
    yield rows.loc[keep, ["seq", "page_view_id", "user_id", "url", "event_time"]]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
