"""Ordered operators against short sequential models of their rules, on
random inputs (hypothesis) that include repeats, nulls and hot keys."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow import schemas
from shopflow.operators import pageviews as pv
from shopflow.operators import sessions as ss

T0 = dt.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

view_rows = st.lists(st.tuples(st.sampled_from(["u1", "u2", None]),
                               st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=25)


@SETTINGS
@given(view_rows, st.data())
def test_in_order_views_follow_the_sequential_rule(spark, rows, data):
    dup = data.draw(st.integers(0, len(rows) - 1))
    table = [(i + 1, 0, i + 1, u, "/p", None if t is None else T0 + dt.timedelta(seconds=t),
              T0) for i, (u, t) in enumerate(rows)]
    table.append(table[dup])
    latest, want = {}, []
    for seq, _, _, user, _, t, _ in sorted(table, key=lambda r: r[0]):
        if user is None or t is None:
            continue
        if user not in latest or t > latest[user]:
            want.append(seq)
        latest[user] = max(latest.get(user, t), t)
    df = spark.createDataFrame(table, schemas.PAGE_VIEWS)
    got = sorted(r.seq for r in pv.in_order_views(df, bucket_width=4).collect())
    assert got == sorted(want)


event_rows = st.lists(st.tuples(st.sampled_from([1, 2, 3]),
                                st.sampled_from([True, False, None])), min_size=1, max_size=25)


@SETTINGS
@given(event_rows, st.sampled_from([None, False, True]))
def test_sessions_follow_the_sequential_rule(spark, rows, seed_last):
    events = [(i + 1, 0, uid, f"e{i + 1}", last, T0) for i, (uid, last) in enumerate(rows)]
    seeds = [] if seed_last is None else [(1, "seed", seed_last), (2, "seed2", False)]
    seed_of = {s[0]: s for s in seeds}
    open_, closed = {}, []
    for seq, _, uid, data, last, _ in events:
        open_.setdefault(uid, []).append((uid, data, last))
        if last or (uid in seed_of and seed_of[uid][2]):
            elems = list(reversed(open_.pop(uid)))
            if uid in seed_of:
                elems.append(seed_of[uid])
            closed.append((uid, seq, elems))
    want_closed = sorted((u, s, [tuple(e) for e in el]) for u, s, el in closed)
    sess = ss.sessions(spark.createDataFrame(events, schemas.USER_EVENTS),
                       spark.createDataFrame(seeds, schemas.SESSION_SEEDS))
    got = sorted((r.id, r.last_seq, [tuple(e) for e in r.user_events])
                 for r in ss.closed_sessions(sess).collect())
    assert got == want_closed
    got_open = {r.id: [tuple(e)[1] for e in r.user_events] for r in ss.open_sessions(sess).collect()}
    want_open = {u: [e[1] for e in reversed(v)] + ([seed_of[u][1]] if u in seed_of else [])
                 for u, v in open_.items() if v}
    assert got_open == want_open
