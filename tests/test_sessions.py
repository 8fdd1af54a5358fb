"""The session tracker's closed-form replay against a poll-by-poll replay."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from fleetpulse.operators import sessions
from fleetpulse.sources.telemetry import SCHEMAS, read_telemetry
from fleetpulse.streaming import tracker
from tests.conftest import rows_of

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 1, 0, 0, tzinfo=UTC)


def replay(pdf: pd.DataFrame, role: str = "", app: str = ""):
    """Poll by poll, server by server, from an empty tracker."""
    points, final = [], []
    for server, rows in pdf.groupby("server"):
        state: list[dict] = []
        for at, poll in sorted(rows.groupby("collected_at"), key=lambda kv: kv[0]):
            as_of = pd.Timestamp(at).to_pydatetime()
            records = poll.drop(columns=["server", "collected_at"]).to_dict("records")
            for r in records:
                r["host_name"] = None if pd.isna(r["host_name"]) else r["host_name"]
                r["login_name"] = None if pd.isna(r["login_name"]) else r["login_name"]
                r["database_name"] = None if pd.isna(r["database_name"]) else r["database_name"]
            state = tracker.advance(state, records, as_of)
            points += tracker.points_of(state, server, as_of, role, app)
        final += [(server, *(r[c] for c in tracker.STATE_COLUMNS)) for r in state]
    return points, final


def requests_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["session_requests"])


def req(at, session, command, elapsed_ms, host="h1", login="app", db="sales", request=0, server="S1"):
    return (server, at, session, request, command, elapsed_ms, 5, db, host, login, T0)


def test_worked_reconcile(spark):
    p1, p2 = T0, T0 + dt.timedelta(minutes=10)
    rows = [req(p1, 60, "SELECT", 5000), req(p1, 61, "SELECT", 9000),
            req(p2, 60, "SELECT", 15000), req(p2, 62, "SELECT", 2000)]
    got = {(r.session_id, r.elapsedtime_sec) for r in sessions.session_state(requests_df(spark, rows)).collect()}
    assert got == {(60, 15), (61, 0), (62, 2)}


def test_null_key_inserts_each_poll(spark):
    p1, p2 = T0, T0 + dt.timedelta(minutes=10)
    rows = [req(p1, 60, "SELECT", 5000, host=None), req(p2, 60, "SELECT", 7000, host=None)]
    got = sorted((r.elapsedtime_sec, r.createdate) for r in sessions.session_state(requests_df(spark, rows)).collect())
    assert got == [(0, p1.replace(tzinfo=None)), (7, p2.replace(tzinfo=None))]


def test_expiry_counts_from_createdate(spark):
    """Zeroed rows are deleted once created more than two days before the poll."""
    p = [T0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, seconds=1)]
    rows = [req(p[0], 60, "SELECT", 5000), req(p[1], 99, "SELECT", 1000), req(p[2], 99, "SELECT", 1000),
            req(p[3], 99, "SELECT", 1000)]
    df = requests_df(spark, rows)
    alive = {(r.ts, r.tags[-1]) for r in sessions.session_duration_points(df).collect()}
    assert (p[2].replace(tzinfo=None), "session_id:60") in alive
    assert (p[3].replace(tzinfo=None), "session_id:60") not in alive


def odd_rows():
    """Made-up request polls: duplicate keys in one poll, NULL host and login, repeated
    identical rows, system sessions, a backup, a restart of elapsed time and long gaps."""
    rows = []
    polls = [T0 + dt.timedelta(minutes=10 * i) for i in range(6)] + [T0 + dt.timedelta(days=3)]
    for i, at in enumerate(polls):
        rows.append(req(at, 70, "SELECT", 1000 * (i + 1)))
        rows.append(req(at, 70, "SELECT", 500, request=1))  # same key, smaller elapsed
        if i % 2 == 0:
            rows.append(req(at, 71, "UPDATE", 3000, host=None))
            rows.append(req(at, 71, "UPDATE", 3000, host=None))  # identical repeat
        rows.append(req(at, 12, "CHECKPOINT", 99000))  # system session
        rows.append(req(at, 80, "BACKUP DATABASE   ", 5000))
        if i in (1, 2, 6):
            rows.append(req(at, 90, "INSERT", 0, login=None))
        rows.append(req(at, 91, "SELECT", 400 if i < 3 else 200000, server="S2"))
    return rows


@pytest.mark.parametrize("source", ["odd_rows", "tiny"])
def test_closed_form_equals_poll_by_poll(spark, tiny, source):
    if source == "odd_rows":
        df = requests_df(spark, odd_rows())
    else:
        df = read_telemetry(spark, "session_requests", tiny)
    pdf = df.toPandas()
    pdf["collected_at"] = pd.to_datetime(pdf["collected_at"], utc=True)
    want_points, want_state = replay(pdf)
    got_points = rows_of(sessions.session_duration_points(df).collect())
    assert got_points == rows_of(want_points)
    got_state = rows_of(sessions.session_state(df).collect())
    assert got_state == rows_of(want_state)
