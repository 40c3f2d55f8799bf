"""Streams replayed from small landing files land what the table forms compute,
and resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import uuid

import pytest

from shopflow import schemas
from shopflow.operators import  payments as pay
from shopflow.operators import sessions as ss
from shopflow.session import STATE_STORE, checkpoint_root, local_path, setting
from shopflow.streaming import sessions as live

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


@pytest.fixture()
def run(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"


def land(spark, run, schema, batches, start=0):
    """Write each batch as its own file under ``run/src`` in order."""
    for i, rows in enumerate(batches, start):
        out = f"{run}/src/b{i:04d}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        for f in glob.glob(os.path.join(local_path(out), "*.parquet")):
            os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    return f"{run}/src"


def at(sec):
    return T0 + dt.timedelta(seconds=sec)


def _views(batch, rows):
    return [(seq, batch, pid, user, url, None if t is None else at(t), at(batch * 600 + seq))
            for seq, pid, user, url, t in rows]


def _events(batch, rows):
    return [(seq, batch, uid, data, last, at(batch * 600 + seq)) for seq, uid, data, last in rows]


def test_windowed_word_counts_are_per_window(spark):
    from shopflow.operators.text import windowed_word_counts
    df = spark.createDataFrame([("a a b", at(0.2)), ("a b c", at(1.5))],
                               "line string, t timestamp")
    got = {(r.window_start, r.word): r["count"]
           for r in windowed_word_counts(df, "line", "t").collect()}
    assert got == {(at(0), "a"): 2, (at(0), "b"): 1, (at(1), "a"): 1, (at(1), "b"): 1,
                   (at(1), "c"): 1}


def test_store_can_keep_the_newest_element(spark):
    ev = spark.createDataFrame([(1, 0, 1, "a", False, T0), (2, 0, 1, "b", True, T0)],
                               schemas.USER_EVENTS)
    seeds = spark.createDataFrame([(1, "s", False), (5, "t", False)], schemas.SESSION_SEEDS)
    state = {r.id: r.data for r in
             ss.store_state(ss.sessions(ev, seeds), seeds, keep="newest").collect()}
    assert state == {1: "b", 5: "t"}


@pytest.fixture()
def spark_store(spark):
    """Spark's own default state store instead of the package's."""
    with setting(spark, STATE_STORE, "org.apache.spark.sql.execution.streaming.state."
                                     "HDFSBackedStateStoreProvider"):
        yield


# Invented events of one user: a closed session, then an open one.
_TWO_SESSIONS = [(1, 0, 1, "a", True, at(0)), (2, 0, 1, "b", False, at(5))]


def _messages(topic, rows):
    """Made-up messages of ``topic``: ``(partition, offset, second, value)``."""
    return [(topic, part, offset, None, value, at(sec)) for part, offset, sec, value in rows]


def _view(pid, user, url, sec):
    return (f'{{"pageViewId": {pid}, "userId": "{user}", "url": "{url}", '
            f'"eventTime": "{at(sec).isoformat()}Z"}}')
