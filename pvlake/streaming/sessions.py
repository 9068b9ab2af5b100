"""Visitor sessions from the record stream, emitted as they close and corrected when views come late.

The query keeps each visitor's sessions as Spark state. Views are first
combined into runs within their task, so that a crawler with much of a batch
sends a few rows to the task that holds its state. Whatever a batch changes
is emitted at once: new and grown sessions, sessions that closed, and marks
for sessions that a late view made part of another one.

A session is closed when a later view of the same visitor has started the
next one, or when the topic has gone on for longer than the gap since the
visitor's last record arrived. That clock is the arrival time, so a view dated
in the future closes nobody else's sessions. A view of any age counts, so the
state grows with the number of sessions; on a cluster, keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pvlake.streaming.changelog import FOLD_EVERY, ChangeLog

SESSION_GAP_SECONDS = 1_800
_MICROS = 1_000_000
_RUN = "guid long, first long, last long, views long, seen long, domains array<string>"
_CHANGE = "guid long, first long, last long, views long, seen long, domains long, followed boolean"
_STATE = "first array<long>, last array<long>, views array<long>, seen array<long>, domains array<array<string>>"


def combine(views: Iterable[pd.DataFrame], gap: int) -> Iterator[pd.DataFrame]:
    """Runs of views (guid, at, seen, domain) that are no more than ``gap`` microseconds apart, batch by batch."""
    for batch in views:
        batch = batch.sort_values(["guid", "at"], ignore_index=True)
        starts = (batch["guid"] != batch["guid"].shift()) | (batch["at"].diff() > gap)
        batch["run"] = starts.cumsum()
        runs = batch.groupby("run").agg(
            guid=("guid", "first"), first=("at", "first"), last=("at", "last"), views=("at", "size"), seen=("seen", "max")
        )
        named = batch.dropna(subset="domain").drop_duplicates(["run", "domain"])
        domains = {run: [] for run in runs.index}
        for run, domain in zip(named["run"], named["domain"]):
            domains[run].append(domain)
        runs["domains"] = list(domains.values())
        yield runs


def merge(runs: Iterable[tuple], gap: int) -> list[tuple]:
    """Sessions from one visitor's runs and sessions (first, last, views, seen, domains), which may overlap."""
    merged: list[tuple] = []
    for first, last, views, seen, domains in sorted(runs, key=lambda run: run[0]):
        if merged and first - merged[-1][1] <= gap:
            before = merged.pop()
            first, last, views = before[0], max(before[1], last), before[2] + views
            seen, domains = max(before[3], seen), before[4] | domains
        merged.append((first, last, views, seen, domains))
    return merged


def _track(gap: int):
    """The state function: takes a visitor's new runs and emits the sessions they change."""

    def versions(sessions: list[tuple]) -> dict[int, tuple]:
        """By start, what is emitted for each session; all but the last are followed by another."""
        return {s[0]: (*s[:4], len(s[4]), i < len(sessions) - 1) for i, s in enumerate(sessions)}

    def changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = [(*numbers, frozenset(domains)) for *numbers, domains in zip(*state.get)] if state.exists else []
        new = [(*numbers, frozenset(domains)) for batch in batches for _, *numbers, domains in batch.to_numpy().tolist()]
        sessions = merge([*old, *new], gap)
        before, after = versions(old), versions(sessions)
        rows = [version for first, version in after.items() if before.get(first) != version]
        rows += [(first, first, 0, 0, 0, True) for first in before if first not in after]
        *numbers, domains = zip(*sessions)
        state.update((*map(list, numbers), [list(own) for own in domains]))
        columns = ["guid", "first", "last", "views", "seen", "domains", "followed"]
        # Every visitor has a frame: columns of plain objects are made without a look at each value.
        yield pd.DataFrame([(key[0], *row) for row in rows], columns=columns, dtype=object)

    return changes


def _resolve(rows: DataFrame) -> DataFrame:
    """The newest version of each session; a version without views says that there is no such session any more."""
    newest = F.max_by(F.struct("session_end", "views", "seen", "domains", "followed"), "batch_id")
    return rows.groupBy("guid", "session_start").agg(newest.alias("_newest"), F.max("batch_id").alias("batch_id")).select(
        "guid", "session_start", "_newest.*", "batch_id"
    )


def session_log(output: str, fold_every: int = FOLD_EVERY) -> ChangeLog:
    return ChangeLog(output, _resolve, fold_every)


def start_visitor_sessions(views: DataFrame, output: str, checkpoint: str, trigger: str = "1 minute",
                           available_now: bool = False, gap_seconds: int = SESSION_GAP_SECONDS,
                           fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the sessions of streamed page views current under ``output``.

    ``views`` has guid, timeCreate, domain and timestamp, the time of arrival.
    """
    gap = gap_seconds * _MICROS
    seen = views.where("guid IS NOT NULL AND timeCreate IS NOT NULL")
    seen = seen.select("guid", F.unix_micros("timeCreate").alias("at"), F.unix_micros("timestamp").alias("seen"), "domain")
    changed = seen.mapInPandas(lambda batches: combine(batches, gap), _RUN).groupBy("guid").applyInPandasWithState(
        _track(gap), _CHANGE, _STATE, "update", GroupStateTimeout.NoTimeout
    )
    log = session_log(output, fold_every)
    rows = changed.select("guid", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                          "views", F.timestamp_micros("seen").alias("seen"), "domains", "followed")
    writer = rows.writeStream.outputMode("update").foreachBatch(log.write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def read_visitor_sessions(spark: SparkSession, output: str, closed_only: bool = False,
                          gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session so far: first and last view, views and distinct domains.

    With ``closed_only``, without those that may go on. A late view may still
    change sessions read before; the next read holds the corrected ones.
    """
    sessions = session_log(output).read(spark).where("views > 0")
    if closed_only:
        silent = F.unix_micros(F.lit(sessions.agg(F.max("seen")).first()[0])) - F.unix_micros("seen")
        sessions = sessions.where(F.col("followed") | (silent > gap_seconds * _MICROS))
    return sessions.select("guid", "session_start", "session_end", "views", "domains")
