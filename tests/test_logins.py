"""Login-failure detectors against reference SQL and hand-built sequences."""

from __future__ import annotations

import random

from eventlens.plans import logins, logins_sql
from tests.compare import check_against_sql


def test_fail_pairs(spark, duck, data_dir):
    check_against_sql(logins.login_fail_pairs_job(spark, data_dir), duck, logins_sql.LOGIN_FAIL_PAIRS_SQL)


def test_fail_sequence(spark, duck, data_dir):
    check_against_sql(logins.login_fail_sequence_job(spark, data_dir), duck, logins_sql.LOGIN_FAIL_SEQUENCE_SQL)


def test_fail_repeat(spark, duck, data_dir):
    check_against_sql(logins.login_fail_repeat_job(spark, data_dir), duck, logins_sql.LOGIN_FAIL_REPEAT_SQL)


def test_fail_bursts(spark, duck, data_dir):
    check_against_sql(logins.login_fail_burst_job(spark, data_dir), duck, logins_sql.LOGIN_FAIL_BURST_SQL)


def test_fails_by_source(spark, duck, data_dir):
    check_against_sql(logins.login_fail_by_ip_job(spark, data_dir), duck, logins_sql.LOGIN_FAIL_BY_IP_SQL)


def test_fails_by_source_counts_redelivered_attempts_once(spark):
    rows = [  # seq, user_id, ip, event_type, event_time; made up for the test
        (1, 10, "10.0.0.1", "fail", 7200), (1, 10, "10.0.0.1", "fail", 7200), (2, 11, "10.0.0.1", "fail", 7300),
        (3, 11, "10.0.0.1", "fail", 10799), (4, 11, "10.0.0.1", "fail", 10800), (5, 12, None, "fail", 7201),
        (6, 12, "10.0.0.1", "success", 7202), (7, 13, "10.0.0.2", "locked", 7203), (8, 14, "10.0.0.2", None, 7204)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    got = sorted((r.ip or "", int(r.window_start.timestamp()), r.fails, r.accounts)
                 for r in logins.fails_by_source(df).collect())
    assert got == [("", 7200, 1, 1), ("10.0.0.1", 7200, 3, 2), ("10.0.0.1", 10800, 1, 1)]


def _burst_model(events, window=2):
    """Plain-Python walk of the burst rule over (t, seq, is_fail) sorted events."""
    out, a, cnt, last = [], None, 0, None
    for t, _, fail in events:
        if a is not None and t > a + window:
            if cnt >= 2:
                out.append((a, last, cnt))
            a, cnt, last = None, 0, None
        if fail:
            if a is None:
                a = t
            cnt, last = cnt + 1, t
        else:
            a, cnt, last = None, 0, None
    if a is not None and cnt >= 2:
        out.append((a, last, cnt))
    return out


def test_bursts_match_model_on_random_sequences(spark):
    # Random attempt sequences made up for the test, dense enough to chain windows.
    rng = random.Random(7)
    rows, expected = [], []
    seq = 0
    for user in range(40):
        t, evs = 1000 + rng.randrange(5), []
        for _ in range(rng.randrange(1, 30)):
            t += rng.choice([0, 0, 1, 1, 2, 2, 3, 5])
            seq += 1
            fail = rng.random() < 0.8
            evs.append((t, seq, fail))
            rows.append((seq, user, "1.2.3.4", "fail" if fail else "success", t))
        expected += [(user, a, last, cnt) for a, last, cnt in _burst_model(sorted(evs))]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    got = logins.fail_bursts(df).selectExpr(
        "user_id", "unix_seconds(first_fail_time) a", "unix_seconds(last_fail_time) l", "fails").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_pairs_sequence_edges(spark):
    # Hand-made attempts: fails 2 s apart, 5 s apart, three fails in a row, and fail-fail-success.
    rows = [(1, 1, "x", "fail", 100), (2, 1, "x", "fail", 102),        # 2 s: pair and sequence
            (3, 2, "x", "fail", 100), (4, 2, "x", "fail", 105),        # 5 s: neither
            (5, 3, "x", "fail", 100), (6, 3, "x", "fail", 101), (7, 3, "x", "fail", 102),
            (8, 4, "x", "fail", 100), (9, 4, "x", "fail", 101), (10, 4, "x", "success", 101)]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    pairs = sorted((r["user_id"], r["first_seq"], r["last_seq"]) for r in logins.fail_pairs(df, bucket=3).collect())
    assert pairs == [(1, 1, 2), (3, 5, 6), (3, 6, 7), (4, 8, 9)]
    seqs = sorted((r["user_id"], r["first_seq"]) for r in logins.fail_sequence(df, bucket=3).collect())
    assert seqs == [(1, 1), (3, 5), (3, 6), (4, 8)]
    bursts = sorted((r["user_id"], r["fails"]) for r in logins.fail_bursts(df).collect())
    assert bursts == [(1, 2), (3, 3)]


def test_long_bursts_match_model(spark):
    # The same kind of made-up sequences, mostly fails, so windows chain for long.
    rng = random.Random(11)
    rows, expected = [], []
    seq = 0
    for user in range(25):
        t, evs = 5000 + rng.randrange(5), []
        for _ in range(rng.randrange(1, 40)):
            t += rng.choice([0, 0, 1, 1, 1, 2, 2, 3])
            seq += 1
            fail = rng.random() < 0.9
            evs.append((t, seq, fail))
            rows.append((seq, user, "1.2.3.4", "fail" if fail else "success", t))
        expected += [(user, a, last, cnt) for a, last, cnt in _burst_model(sorted(evs))]
    df = spark.createDataFrame(rows, "seq long, user_id long, ip string, event_type string, event_time long")
    got = logins.fail_bursts(df).selectExpr(
        "user_id", "unix_seconds(first_fail_time) a", "unix_seconds(last_fail_time) l", "fails").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_one_busy_user_is_walked_in_many_buckets(spark):
    # Made-up attempts of two users who never pause, so windows reach across the edges of buckets.
    rng = random.Random(5)
    for window, bucket in ((2, 3), (2, 7), (4, 10), (0, 1)):
        rows, expected = [], []
        for user, success in ((1, 0.0), (None, 0.1)):
            t, evs = -50, []
            for seq in range(600):
                t += rng.choice([0, 1, 1, 1, 2, 3])
                evs.append((t, seq, rng.random() >= success))
                rows.append((seq, user, "fail" if evs[-1][2] else "success", t))
            expected += [(user or 0, a, last, cnt) for a, last, cnt in _burst_model(evs, window)]
        df = spark.createDataFrame(rows, "seq long, user_id long, event_type string, event_time long")
        got = logins.fail_bursts(df, window, bucket).selectExpr(
            "coalesce(user_id, 0)", "unix_seconds(first_fail_time)", "unix_seconds(last_fail_time)", "fails").collect()
        assert sorted(tuple(r) for r in got) == sorted(expected)
