"""Property tests: generated event sequences against plain-Python models of the rules.

All rows here are generated by hypothesis for the test.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens.plans import adfraud, logins, orders

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

login_rows = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["fail", "fail", "success", "locked"]),
                                st.integers(0, 12)), min_size=1, max_size=25)


def _login_frame(spark, rows):
    data = [(i + 1, u, "ip", kind, t) for i, (u, kind, t) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, user_id long, ip string, event_type string, event_time long"), data


def _pairs_model(data, bound, inclusive):
    out = set()
    by_user = {}
    for seq, user, _, kind, t in data:
        by_user.setdefault(user, []).append((t, seq, kind))
    for user, evs in by_user.items():
        evs.sort()
        for (t0, s0, k0), (t1, s1, k1) in zip(evs, evs[1:]):
            gap = t1 - t0
            if k0 == k1 == "fail" and (gap <= bound if inclusive else gap < bound):
                out.add((user, s0, s1))
    return out


@SETTINGS
@given(login_rows)
def test_pairs_and_sequence_match_model(spark, rows):
    df, data = _login_frame(spark, rows)
    pairs = {(r["user_id"], r["first_seq"], r["last_seq"]) for r in logins.fail_pairs(df, bucket=5).collect()}
    assert pairs == _pairs_model(data, 2, True)
    seqs = {(r["user_id"], r["first_seq"], r["last_seq"]) for r in logins.fail_sequence(df, bucket=5).collect()}
    assert seqs == _pairs_model(data, 5, False)


click_rows = st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), st.integers(0, 3 * 86400)),
                      min_size=1, max_size=30)


@SETTINGS
@given(click_rows, st.integers(1, 4))
def test_click_cap_matches_model(spark, rows, cap):
    data = [(i + 1, u, a, "p", "c", t) for i, (u, a, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user_id long, ad_id long, province string, city string, "
                                     "event_time long")
    groups = {}
    for row in data:
        groups.setdefault((row[1], row[2], row[5] // 86400), []).append((row[5], row[0]))
    kept, warned = set(), set()
    for key, clicks in groups.items():
        clicks.sort()
        kept |= {seq for _, seq in clicks[:cap]}
        if len(clicks) > cap:
            warned.add((key[0], key[1], clicks[cap][0]))
    assert {r["seq"] for r in adfraud.capped_clicks(df, cap).collect()} == kept
    got = {(r["user_id"], r["ad_id"], int(r["warn_time"].timestamp()))
           for r in adfraud.blacklist_warnings(df, cap).collect()}
    assert got == warned


order_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["create", "pay", "refund"]),
                                st.integers(0, 2000)), min_size=1, max_size=20)


@SETTINGS
@given(order_rows)
def test_order_status_matches_model(spark, rows):
    data = [(i + 1, o, kind, "tx" if kind == "pay" else "", t) for i, (o, kind, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, order_id long, event_type string, tx_id string, event_time long")
    expected = {}
    for order in {r[1] for r in data}:
        cs = [r[4] for r in data if r[1] == order and r[2] == "create"]
        ps = [r[4] for r in data if r[1] == order and r[2] == "pay"]
        c, p = (min(cs) if cs else None), (min(ps) if ps else None)
        if c is None and p is None:
            continue
        if c is not None and p is not None:
            expected[order] = "payed" if p <= c + 900 else "payed but already timeout"
        else:
            expected[order] = "timeout" if c is not None else "payed but not created"
    got = {r["order_id"]: r["status"] for r in orders.order_status(df).collect()}
    assert got == expected
