"""Running requests: active user requests, request episodes and the session tracker.

``session_requests`` holds, per poll, every running request with its
session. Session ids up to 50 are system tasks.

The session tracker keeps a table of user sessions between polls. At each poll
(``as_of`` = the poll time) it first deletes zeroed rows created more than two
days earlier, then sets tracked rows whose key is running to the new elapsed
time and all other tracked rows to 0, inserts keys not yet tracked, and emits
one duration gauge per tracked row. A key part that is NULL never matches, so
such a request is inserted afresh at every poll.

Replaying that loop poll by poll would be sequential per server. Instead each
tracked row's lifetime is computed as a segment of the server's poll index:
a row created at poll ``c`` is deleted at the first poll ``t >= expiry(c)``
(the first poll more than two days after ``c``) whose previous poll left it at
0. Segments are found in one sorted pass per partition (a key holds at most
one row per poll of the server), and expanded to one point per poll they span.

A run can resume from saved state: a saved row counts as seen at its server's last
poll, with the expiry that its own creation date gives it.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.constants import MAX_SYSTEM_SESSION_ID, QUERY_DURATION_METRIC
from fleetpulse.functions.numeric import trunc_div
from fleetpulse.functions.points import point, static_tag, tag, tag_array
from fleetpulse.functions.timeutil import utc_day

KEY = ("session_id", "command", "source_host", "login_name", "db")
REQUEST = ("server", "session_id", "request_id", "start_time")


def is_user_request(session_col: str = "session_id") -> Column:
    return F.col(session_col) > MAX_SYSTEM_SESSION_ID


def not_backup(command_col: str = "command") -> Column:
    return F.rtrim(F.col(command_col)) != "BACKUP DATABASE"


def active_requests(requests: DataFrame) -> DataFrame:
    """Per poll, the user requests the session tracker follows (no minimum duration)."""
    r = requests.dropDuplicates().where(is_user_request() & not_backup())
    return r.select("server", "collected_at", "session_id", "command",
                    F.col("host_name").alias("source_host"), "login_name",
                    F.col("database_name").alias("db"),
                    trunc_div(F.col("total_elapsed_time"), F.lit(1000)).alias("elapsedtime_sec"))


def request_episodes(requests: DataFrame) -> DataFrame:
    """One row per request, stitched across the polls that saw it."""
    r = requests.dropDuplicates().where(is_user_request())
    latest = F.max_by(F.struct("command", "login_name", "host_name"), "collected_at")
    g = r.groupBy(*REQUEST).agg(
        F.min("collected_at").alias("first_seen"), F.max("collected_at").alias("last_seen"),
        F.count_distinct("collected_at").alias("polls"),
        (F.max("total_elapsed_time") / F.lit(1000.0)).alias("max_elapsed_s"),
        latest.alias("_l"))
    return g.select(*REQUEST, "first_seen", "last_seen", "polls", "max_elapsed_s",
                    F.col("_l.command").alias("command"), F.col("_l.login_name").alias("login_name"),
                    F.rtrim(F.col("_l.host_name")).alias("host_name"))


def longest_requests_top(episodes: DataFrame, top: int = 10) -> DataFrame:
    """Per server and day of last sighting, the ``top`` longest-running requests."""
    e = episodes.withColumn("day", utc_day("last_seen"))
    w = Window.partitionBy("server", "day").orderBy(
        F.col("max_elapsed_s").desc(), "session_id", "request_id", "start_time")
    ranked = e.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("server", "day", F.col("rank").cast("int").alias("rank"), "session_id",
                         "request_id", "start_time", "max_elapsed_s", "command")


def _fold(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def login_activity_daily(episodes: DataFrame) -> DataFrame:
    """Per server, day and login (case and surrounding spaces ignored): requests,
    accumulated elapsed seconds and distinct client hosts."""
    e = episodes.where(F.col("login_name").isNotNull())
    return e.groupBy("server", utc_day("last_seen").alias("day"), _fold("login_name").alias("login")) \
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("max_elapsed_s").alias("total_elapsed_s"),
             F.count_distinct(_fold("host_name")).alias("hosts"))


def distinct_hosts_estimate(requests: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per server and day: estimated distinct client hosts and logins (HyperLogLog++),
    and the exact row count."""
    return requests.groupBy("server", utc_day("collected_at").alias("day")).agg(
        F.approx_count_distinct(_fold("host_name"), rsd).alias("hosts_est"),
        F.approx_count_distinct(_fold("login_name"), rsd).alias("logins_est"),
        F.count(F.lit(1)).alias("total_rows"))


# --- session tracker ------------------------------------------------------

#: Saved tracker state: tracked rows and, without a creation date, one row per server for its last poll.
SAVED_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("session_id", T.IntegerType()),
    T.StructField("command", T.StringType()), T.StructField("source_host", T.StringType()),
    T.StructField("login_name", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("elapsedtime_sec", T.LongType()), T.StructField("createdate", T.TimestampType()),
    T.StructField("updatedate", T.TimestampType()), T.StructField("last_poll", T.TimestampType()),
])


def saved_sessions(saved: DataFrame) -> DataFrame:
    """The tracked rows of saved state."""
    return saved.where(F.col("createdate").isNotNull()).drop("last_poll")


def indexed_polls(requests: DataFrame, expiry_days: int = 2) -> DataFrame:
    """The server's polls numbered in time order, each with ``expire_idx``: the index of
    the first poll more than ``expiry_days`` after it, and the server's last index.

    The window runs over the poll list (one row per poll), whose size follows
    the polling cadence, not the number of requests.
    """
    polls = requests.select("server", "collected_at").distinct()
    w = Window.partitionBy("server").orderBy("collected_at")
    horizon = expiry_days * 86_400 * 1_000_000
    wr = Window.partitionBy("server").orderBy(F.unix_micros("collected_at")).rangeBetween(0, horizon)
    wall = Window.partitionBy("server")
    return (polls.withColumn("idx", F.row_number().over(w).cast("long"))
            .withColumn("expire_idx", F.col("idx") + F.count(F.lit(1)).over(wr))
            .withColumn("last_idx", F.count(F.lit(1)).over(wall).cast("long")))


_SEGMENT_SCHEMA = T.StructType([
    T.StructField("server", T.StringType()), T.StructField("session_id", T.IntegerType()),
    T.StructField("command", T.StringType()), T.StructField("source_host", T.StringType()),
    T.StructField("login_name", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("created", T.LongType()),
    T.StructField("start_idx", T.LongType()), T.StructField("end_idx", T.LongType()),
])


_SEGMENT_KEY = ("server", *KEY)


def _walk(idxs: list[int], elapsed: list[int], expire: list[int], last: int) -> list[tuple[int, int]]:
    """Lifetimes ``(start, end)`` of the tracked rows of one key, from its sightings
    (poll index, elapsed, expiry index), sorted by poll index, one per poll."""
    positive = {i for i, e in zip(idxs, elapsed) if e > 0}
    exp_at = dict(zip(idxs, expire))
    out = []
    k = 0
    while k < len(idxs):
        c = idxs[k]
        t = max(c + 1, exp_at[c])
        while (t - 1) in positive:
            t += 1
        out.append((c, min(t - 1, last)))
        if t > last:
            break
        k = bisect.bisect_left(idxs, t)
    return out


def _segments_in_partition(batches):
    """Walk every key of a partition whose rows arrive sorted by key and poll index.

    Rows of the key that ends a batch are held back until the next batch, so a
    key split across Arrow batches is walked once, whole.
    """
    cols = list(_SEGMENT_KEY)
    held = None

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        keys = list(pdf[cols].itertuples(index=False, name=None))
        idx, el, ex, la, made = (pdf[c].tolist() for c in ("idx", "elapsed", "expire_idx", "last_idx", "created"))
        start = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start]:
                for s, e in _walk(idx[start:i], el[start:i], ex[start:i], int(la[start])):
                    out.append((*keys[start], made[bisect.bisect_left(idx, s, start, i)], s, e))
                start = i
        return pd.DataFrame(out, columns=[*cols, "created", "start_idx", "end_idx"])

    for pdf in batches:
        if held is not None:
            pdf = pd.concat([held, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last_key = tuple(pdf[cols].iloc[-1])
        tail = (pdf[cols] == pd.Series(last_key, index=cols)).all(axis=1)
        held = pdf[tail]
        if (~tail).any():
            yield walk(pdf[~tail].reset_index(drop=True))
    if held is not None and not held.empty:
        yield walk(held.reset_index(drop=True))


def _saved_sightings(saved: DataFrame, polls: DataFrame) -> DataFrame:
    """Saved rows as seen at their server's last poll, with the expiry of their creation date."""
    created = polls.select("server", F.col("collected_at").alias("createdate"), "expire_idx", "last_idx")
    last = polls.select("server", F.col("collected_at").alias("last_poll"), "idx")
    return (saved.where(F.col("createdate").isNotNull()).join(created, ["server", "createdate"]).join(last, ["server", "last_poll"])
            .select("server", *KEY, "elapsedtime_sec", F.unix_micros("createdate").alias("created"), "idx", "expire_idx", "last_idx"))


def tracked_rows(requests: DataFrame, expiry_days: int = 2, keep=None,
                 saved: DataFrame | None = None) -> tuple[DataFrame, tuple[DataFrame, DataFrame]]:
    """Lifetimes of every tracked row: ``(segments, polls)``.

    ``segments`` has the key, the creation time (``created``, in microseconds),
    ``start_idx``/``end_idx`` (inclusive poll indexes), ``keyed`` (False for rows with
    a NULL key part) and, for those, the elapsed time seen when inserted
    (``first_elapsed``). ``polls`` tells which polls are ``new``: with ``saved`` state
    only those after each server's last poll are applied. ``keep``, when given,
    is applied to the polls, the sightings and the segments as each is built
    (for example ``DataFrame.checkpoint``), so each is computed once.
    """
    keep = keep or (lambda d: d)
    r = requests.dropDuplicates()
    if saved is None:
        polls = indexed_polls(r, expiry_days).withColumn("new", F.lit(True))
    else:
        last = saved.where(F.col("createdate").isNull()).select("server", "last_poll")
        r = r.join(last, ["server"], "left").where(F.col("last_poll").isNull() | (F.col("collected_at") > F.col("last_poll"))).drop("last_poll")
        # Earlier polls that the saved rows refer to take part in the numbering.
        earlier = saved.select("server", F.explode(F.array("createdate", "last_poll")).alias("collected_at")).where(F.col("collected_at").isNotNull())
        polls = indexed_polls(r.select("server", "collected_at").unionByName(earlier), expiry_days).join(last, ["server"], "left")
        polls = polls.withColumn("new", F.col("last_poll").isNull() | (F.col("collected_at") > F.col("last_poll"))).drop("last_poll")
    polls = keep(polls)
    act = active_requests(r).join(polls.drop("new"), ["server", "collected_at"], "inner")
    act = act.select("server", *KEY, "elapsedtime_sec", F.unix_micros("collected_at").alias("created"), "idx", "expire_idx", "last_idx")
    if saved is not None:
        act = act.unionByName(_saved_sightings(saved, polls))
    keyed_cond = F.lit(True)
    for k in KEY:
        keyed_cond = keyed_cond & F.col(k).isNotNull()
    sightings = (act.where(keyed_cond)
                 .groupBy("server", *KEY, "created", "idx", "expire_idx", "last_idx")
                 .agg(F.max("elapsedtime_sec").alias("elapsed")))
    sightings = keep(sightings)
    seg = (sightings.repartition(*_SEGMENT_KEY)
           .sortWithinPartitions(*_SEGMENT_KEY, "idx")
           .mapInPandas(_segments_in_partition, _SEGMENT_SCHEMA))
    seg = seg.withColumn("keyed", F.lit(True)).withColumn("first_elapsed", F.lit(None).cast("long"))
    loose = act.where(~keyed_cond)
    start = F.col("idx")
    exp = F.col("expire_idx")
    end_plus = (F.when(exp > start + 1, exp)
                .when(F.col("elapsedtime_sec") > 0, start + 2)
                .otherwise(start + 1))
    loose = loose.select("server", *KEY, "created", start.alias("start_idx"),
                         F.least(end_plus - 1, F.col("last_idx")).alias("end_idx"),
                         F.lit(False).alias("keyed"),
                         F.col("elapsedtime_sec").alias("first_elapsed"))
    return keep(seg.unionByName(loose)), (polls, sightings)


#: Polls of a server that are joined to a tracked row at once.
_POLL_BLOCK = 128


def _expand(segments: DataFrame, polls: DataFrame, sightings: DataFrame) -> DataFrame:
    """One row per tracked row and poll it is alive at, with its elapsed time there.

    Tracked rows outlive their requests by days, so this is by far the largest table. The
    joins come before it is made: they bring each tracked row its polls and sightings as
    arrays, a block of polls at a time.
    """
    block = F.floor(F.col("idx") / _POLL_BLOCK).alias("_block")
    times = polls.where("new").groupBy("server", block).agg(F.collect_list(F.struct("idx", "collected_at")).alias("_polls"))
    seen = sightings.groupBy("server", *KEY, block).agg(F.map_from_entries(F.collect_list(F.struct("idx", "elapsed"))).alias("_seen"))
    first, last = (F.floor(F.col(c) / _POLL_BLOCK) for c in ("start_idx", "end_idx"))
    e = (segments.withColumn("_block", F.explode(F.sequence(first, last)))
         .join(seen, ["server", *KEY, "_block"], "left").join(times, ["server", "_block"]))
    alive = F.filter("_polls", lambda p: p["idx"].between(F.col("start_idx"), F.col("end_idx")))
    e = e.withColumn("_poll", F.explode(alive)).select("*", "_poll.*")
    elapsed = F.when(F.col("keyed"), F.coalesce(F.col("_seen")[F.col("idx")], F.lit(0))) \
        .otherwise(F.when(F.col("idx") == F.col("start_idx"), F.col("first_elapsed")).otherwise(0))
    return e.withColumn("elapsedtime_sec", elapsed.cast("long")).drop("_polls", "_seen", "_poll", "_block")


def session_duration_points(requests: DataFrame, role: str = "", app: str = "",
                            expiry_days: int = 2) -> DataFrame:
    """The tracker's duration gauges: one per tracked row (zeroed rows included) per poll."""
    segments, (polls, sightings) = tracked_rows(requests, expiry_days)
    return session_points(_expand(segments, polls, sightings), role, app)


def session_points(alive: DataFrame, role: str = "", app: str = "") -> DataFrame:
    """One duration gauge per tracked row and poll (``server``, ``collected_at``, the key
    and ``elapsedtime_sec``)."""
    tags = tag_array(static_tag("role", role), static_tag("app", app),
                     tag("elapsedtime_sec", "elapsedtime_sec"), tag("db", "db"),
                     tag("command", "command"), tag("source_host", "source_host"),
                     tag("login_name", "login_name"), tag("session_id", "session_id"))
    return point(alive, QUERY_DURATION_METRIC, "elapsedtime_sec", "collected_at", "server", tags)


def session_state(requests: DataFrame, expiry_days: int = 2) -> DataFrame:
    """The tracker's table after the last poll of each server."""
    segments, (polls, sightings) = tracked_rows(requests, expiry_days)
    return final_state(segments, polls, sightings)


def final_state(segments: DataFrame, polls: DataFrame, sightings: DataFrame) -> DataFrame:
    """Tracked rows alive at each server's last poll, with their dates."""
    final = segments.join(polls.select("server", "last_idx").distinct(), ["server"], "inner") \
        .where(F.col("end_idx") == F.col("last_idx"))
    updated = polls.select("server", F.col("idx").alias("end_idx"),
                           F.col("collected_at").alias("updatedate"))
    seen = sightings.select("server", *KEY, F.col("idx").alias("end_idx"), F.col("elapsed").alias("_seen"))
    s = (final.join(updated, ["server", "end_idx"], "inner")
         .join(seen, ["server", *KEY, "end_idx"], "left"))
    elapsed = F.when(F.col("keyed"), F.coalesce("_seen", F.lit(0))).otherwise(
        F.when(F.col("start_idx") == F.col("end_idx"), F.col("first_elapsed")).otherwise(0))
    return s.select("server", "session_id", "command", "source_host", "login_name", "db",
                    elapsed.cast("long").alias("elapsedtime_sec"),
                    F.timestamp_micros("created").alias("createdate"), "updatedate")


def tracker_outputs(requests: DataFrame, role: str = "", app: str = "", expiry_days: int = 2,
                    checkpoint: bool = False, saved: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(points, state to save)`` from one computation of the tracked rows, resumed from
    ``saved`` state if given. With ``checkpoint`` the segments, polls and sightings are
    checkpointed (reliably, to the context's checkpoint folder) so both outputs reuse them."""
    keep = (lambda d: d.checkpoint()) if checkpoint else None
    segments, (polls, sightings) = tracked_rows(requests, expiry_days, keep, saved)
    points = session_points(_expand(segments, polls, sightings), role, app)
    last = polls.groupBy("server").agg(F.max("collected_at").alias("last_poll"))
    state = final_state(segments, polls, sightings).join(last, ["server"]).unionByName(last, allowMissingColumns=True)
    return points, state.select(SAVED_SCHEMA.fieldNames())
