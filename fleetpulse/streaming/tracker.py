"""The session tracker as a pure state transition, for streaming state.

``advance(state, poll_rows, as_of)`` applies one poll (its request rows as
dicts) to a server's tracker table: expire zeroed rows created more than two
days before ``as_of``, update or zero tracked rows and insert new keys.
``points_of`` gives one duration gauge per tracked row.
"""

from __future__ import annotations

import datetime as dt

KEY = ("session_id", "command", "source_host", "login_name", "db")
STATE_COLUMNS = (*KEY, "elapsedtime_sec", "createdate", "updatedate")


def _key(row: dict) -> tuple | None:
    k = tuple(row[c] for c in KEY)
    if any(v is None or (isinstance(v, float) and v != v) for v in k):
        return None
    return k


def active_rows(poll: list[dict]) -> list[dict]:
    """User requests of one poll (distinct input rows), as tracker rows."""
    seen, out = set(), []
    for r in poll:
        ident = tuple(sorted(r.items()))
        if ident in seen:
            continue
        seen.add(ident)
        if r["session_id"] > 50 and r["command"].rstrip() != "BACKUP DATABASE":
            out.append({"session_id": r["session_id"], "command": r["command"],
                        "source_host": r["host_name"], "login_name": r["login_name"],
                        "db": r["database_name"], "elapsedtime_sec": int(r["total_elapsed_time"]) // 1000})
    return out


def advance(state: list[dict], poll: list[dict], as_of: dt.datetime,
            expiry: dt.timedelta = dt.timedelta(days=2)) -> list[dict]:
    """The tracker table after one poll (rows as dicts with ``STATE_COLUMNS``); ``poll``
    holds the poll's request rows as dicts."""
    kept = [r for r in state if not (r["elapsedtime_sec"] == 0 and r["createdate"] < as_of - expiry)]
    newest: dict[tuple, int] = {}
    loose: list[dict] = []
    for row in active_rows(poll):
        k = _key(row)
        if k is None:
            loose.append(row)
        else:
            newest[k] = max(newest.get(k, row["elapsedtime_sec"]), row["elapsedtime_sec"])
    matched = set()
    for r in kept:
        k = _key(r)
        if k is not None and k in newest:
            r["elapsedtime_sec"] = int(newest[k])
            matched.add(k)
        else:
            r["elapsedtime_sec"] = 0
        r["updatedate"] = as_of
    for k, e in newest.items():
        if k not in matched:
            kept.append({**dict(zip(KEY, k)), "elapsedtime_sec": int(e), "createdate": as_of,
                         "updatedate": as_of})
    for row in loose:
        kept.append({**{c: row[c] for c in KEY}, "elapsedtime_sec": int(row["elapsedtime_sec"]),
                     "createdate": as_of, "updatedate": as_of})
    return kept


def points_of(state: list[dict], server: str, as_of: dt.datetime, role: str = "", app: str = "") -> list[tuple]:
    """One ``sqlserver.queryduration`` gauge per tracked row."""
    def t(k, v):
        return f"{k}:{'' if v is None else v}"
    out = []
    for r in state:
        tags = [t("role", role), t("app", app), t("elapsedtime_sec", r["elapsedtime_sec"]),
                t("db", r["db"]), t("command", r["command"]), t("source_host", r["source_host"]),
                t("login_name", r["login_name"]), t("session_id", r["session_id"])]
        out.append(("sqlserver.queryduration", "gauge", as_of, float(r["elapsedtime_sec"]), server, tags))
    return out
