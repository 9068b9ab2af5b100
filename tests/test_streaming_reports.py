"""Streaming reports against brute-force answers over the parsed records."""

from __future__ import annotations

import datetime as dt
import os
import sys
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pvlake.jobs import streams as jobs
from pvlake.operators.sessions import sessionize
from pvlake.plans.ingest import parse_records
from pvlake.sources.topic import replay_records
from pvlake.streaming import reports as streams
from pvlake.streaming.changelog import ChangeLog
from pvlake.streaming.sessions import combine, read_visitor_sessions
from tests import line_rules
from tests.oracle import assert_rows_match, duck

FOLDER = "odd"


def _records(tables_dir):
    rows = duck(tables_dir).execute('SELECT "partition", "offset", value FROM topic_records').fetchall()
    out = []
    for part, off, v in rows:
        parsed = line_rules.parse(None if v is None else bytes(v).decode("utf-8", errors="replace"))
        out.append((part, off, v, dict(zip([n for _, n, _ in line_rules.FIELDS], parsed))))
    return out


def _age(p):
    if p["timeCreate"] is None or p["cookieCreate"] is None:
        return None
    return int(p["timeCreate"].replace(tzinfo=dt.timezone.utc).timestamp() // 1) - int(
        p["cookieCreate"].replace(tzinfo=dt.timezone.utc).timestamp() // 1)


def test_young_cookie_alerts(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    expected = [(part, off, p["guid"], _age(p)) for part, off, _, p in _records(tables_dir)
                if _age(p) is not None and _age(p) < 1_800_000]
    got = jobs.stream_young_cookie_alerts(spark, tables_dir)
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_dedupe_topic_keeps_each_payload_once(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    holders = defaultdict(set)
    for part, off, v, _ in _records(tables_dir):
        if v is not None:
            holders[bytes(v)].add((part, off))
    got = jobs.stream_dedupe_topic(spark, tables_dir).collect()
    assert sorted(bytes(r["value"]) for r in got) == sorted(holders)
    assert all((r["partition"], r["offset"]) in holders[bytes(r["value"])] for r in got)


def test_views_per_minute(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    views, visitors = Counter(), defaultdict(set)
    for _, _, _, p in _records(tables_dir):
        if p["timeCreate"] is None:
            continue
        key = (p["timeCreate"].replace(second=0, microsecond=0), p["domain"])
        views[key] += 1
        if p["guid"] is not None:
            visitors[key].add(p["guid"])
    expected = [(k[0], k[1], n, len(visitors[k])) for k, n in views.items()]
    assert_rows_match([tuple(r) for r in jobs.stream_views_per_minute(spark, tables_dir).collect()], expected)


def test_shared_ips(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    seen = defaultdict(set)
    for _, _, _, p in _records(tables_dir):
        seen[p["ip"]]
        if p["guid"] is not None:
            seen[p["ip"]].add(p["guid"])
    expected = [(ip, len(g)) for ip, g in seen.items()]
    assert_rows_match([tuple(r) for r in jobs.stream_shared_ips(spark, tables_dir).collect()], expected)


def test_top_domains(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    counts = Counter()
    for _, _, _, p in _records(tables_dir):
        counts[p["domain"]] += p["guid"] is not None
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:5]
    got = [tuple(r) for r in jobs.stream_top_domains(spark, tables_dir).collect()]
    assert got == expected


def test_stream_sessions_equal_batch_sessions(spark, data_dir):
    tables_dir = f"{data_dir}/{FOLDER}"
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet")
    views = parse_records(records).where("guid IS NOT NULL AND timeCreate IS NOT NULL")
    batch = sessionize(views, distinct_columns=("domain",)).select(
        "guid", "session_start", "session_end", "views", "domains")
    got = jobs.stream_visitor_sessions(spark, tables_dir)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()])


def test_session_gap_boundary_and_closed_sessions(spark, scratch):
    t0 = dt.datetime(2024, 3, 1)
    times = [t0, t0 + dt.timedelta(seconds=1800), t0 + dt.timedelta(seconds=3600, microseconds=1),
             t0 + dt.timedelta(hours=5)]
    # Made-up payloads: one visitor (guid 42) at chosen times.
    lines = [(f"{t.isoformat(sep=' ')}" + "\t" * 13 + "42" + "\t" * 10).encode() for t in times]
    table = spark.createDataFrame(
        [("pageview-raw", 0, i, t0, 0, None, v) for i, v in enumerate(lines)],
        "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary")
    source = os.path.join(scratch, "records")
    table.coalesce(1).write.parquet(source)
    out, ckpt = os.path.join(scratch, "closed"), os.path.join(scratch, "ckpt")
    streams.start_visitor_sessions(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()

    def read(**options):
        rows = read_visitor_sessions(spark, out, **options).collect()
        return sorted((r["session_start"], r["views"]) for r in rows)

    assert read(closed_only=True) == [(times[0], 2), (times[2], 1)]
    assert read() == [(times[0], 2), (times[2], 1), (times[3], 1)]


def test_sessions_of_repeated_unnamed_and_undated_records(spark, scratch):
    t0 = dt.datetime(2024, 3, 1)
    large = 2**62 + 1
    # Made-up payloads: (visitor, minute, domain, minute of arrival).
    views = [(large, 0, "a.example", 0), (large, 0, "a.example", 0), (large, 20, "b.example", None), (large, 10, "", 5),
             (large, 90, "a.example", 90), (7, 5, "a.example", None), ("", 5, "a.example", 5)]
    minute = lambda m: None if m is None else t0 + dt.timedelta(minutes=m)
    lines = [(f"{minute(m)}" + "\t" * 8 + domain + "\t" * 5 + f"{guid}" + "\t" * 10).encode() for guid, m, domain, _ in views]
    rows = [("pageview-raw", 0, i, minute(v[3]), 0, None, line) for i, (v, line) in enumerate(zip(views, lines))]
    rows.append(("pageview-raw", 0, len(rows), t0, 0, None, None))
    source, out, ckpt = (os.path.join(scratch, name) for name in ("records", "out", "ckpt"))
    spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
    ).coalesce(1).write.parquet(source)
    streams.start_visitor_sessions(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()
    assert sorted(tuple(r) for r in read_visitor_sessions(spark, out).collect()) == [
        (7, minute(5), minute(5), 1, 1), (large, minute(0), minute(20), 4, 3), (large, minute(90), minute(90), 1, 1)]


def test_views_are_combined_without_a_call_for_each_run():
    def calls(visitors):
        views = pd.DataFrame({"guid": range(visitors), "at": 0, "seen": 0, "domain": ["a.example", None] * (visitors // 2)})
        seen = []
        sys.setprofile(lambda frame, event, arg: seen.append(event) if event == "call" else None)
        try:
            runs = next(combine([views], 1))
        finally:
            sys.setprofile(None)
        assert list(runs["domains"]) == [["a.example"], []] * (visitors // 2)
        return len(seen)

    assert calls(5000) - calls(10) < 5000


def _plain_sessions(views):
    """Sessions of (guid, time, domain) rows by walking through each visitor's sorted views."""
    out = []
    for guid in {g for g, _, _ in views}:
        last = None
        for t, domain in sorted(((t, d) for g, t, d in views if g == guid), key=lambda v: v[0]):
            if last is None or (t - last).total_seconds() > 1800:
                out.append([guid, t, t, 0, set()])
            out[-1][2] = last = t
            out[-1][3] += 1
            out[-1][4] |= {domain} - {None}
    return [(g, a, b, n, len(d)) for g, a, b, n, d in out]


def test_late_views_and_restarts_correct_sessions(spark, data_dir, scratch):
    source, table = _two_file_source(data_dir, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        streams.start_visitor_sessions(replay_records(spark, source), out, ckpt, available_now=True, fold_every=2).awaitTermination()

    run()
    # Made-up payloads: a visitor's views an hour apart, then a late one that joins them.
    t0 = dt.datetime(2024, 3, 1)
    for name, minutes in (("b", [0, 60]), ("c", [30])):
        lines = [(f"{t0 + dt.timedelta(minutes=m)}" + "\t" * 13 + "42" + "\t" * 10).encode() for m in minutes]
        rows = table.slice(0, len(lines)).set_column(
            table.column_names.index("value"), "value", [pa.array(lines, table.schema.field("value").type)])
        pq.write_table(rows, os.path.join(source, f"{name}.parquet"))
        run()
    pq.write_table(table.slice(1500), os.path.join(source, "d.parquet"))
    run()
    run()
    views = [(p["guid"], p["timeCreate"], p["domain"]) for *_, p in _records(f"{data_dir}/odd")
             if p["guid"] is not None and p["timeCreate"] is not None]
    views += [(42, t0 + dt.timedelta(minutes=m), "") for m in (0, 30, 60)]
    got = [tuple(r) for r in read_visitor_sessions(spark, out).collect()]
    assert (42, t0, t0 + dt.timedelta(hours=1), 3, 1) in got
    assert_rows_match(got, _plain_sessions(views))


def test_only_time_on_the_topic_closes_sessions(spark, scratch):
    """A view dated years ahead closes no session; records that arrive later do. Payloads are made up."""
    source, out, ckpt = (os.path.join(scratch, name) for name in ("records", "out", "ckpt"))
    t0 = dt.datetime(2024, 3, 1)

    def arrive(number, rows):
        values = [(f"{at}" + "\t" * 13 + str(guid) + "\t" * 10).encode() for guid, at, _ in rows]
        table = [("pageview-raw", 0, number, t0 + dt.timedelta(minutes=m), 0, None, v) for v, (_, _, m) in zip(values, rows)]
        spark.createDataFrame(
            table, "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
        ).coalesce(1).write.mode("append").parquet(source)
        streams.start_visitor_sessions(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()
        return sorted(r.guid for r in read_visitor_sessions(spark, out, closed_only=True).collect())

    assert arrive(0, [(1, t0, 0), (2, t0, 0), (3, dt.datetime(2044, 1, 1), 1)]) == []
    assert arrive(1, [(2, t0 + dt.timedelta(minutes=25), 25), (4, t0, 31)]) == [1]
    assert arrive(2, [(1, t0 + dt.timedelta(minutes=20), 32)]) == [3]
    found = {r.guid: r.views for r in read_visitor_sessions(spark, out).collect()}
    assert found == {1: 2, 2: 2, 3: 1, 4: 1}


def test_old_changes_are_folded_and_a_failed_fold_loses_nothing(spark, scratch):
    largest = streams._largest("k", value="n")
    fail = [False]

    def resolve(rows):
        if fail[0]:
            raise OSError("made-up failure while folding")
        return largest(rows)

    log, expected = ChangeLog(scratch, resolve, fold_every=3), {}

    def write(batch_id):
        rows = [(k, batch_id * 10 + k) for k in range(batch_id, batch_id + 3)]
        log.write(spark.createDataFrame(rows, "k long, n long"), batch_id)
        expected.update(rows)

    current = lambda: {r.k: r.n for r in ChangeLog(scratch, largest).read(spark).collect()}
    for batch_id in range(8):
        if batch_id == 3:
            fail[0] = True
            with pytest.raises(OSError):
                write(batch_id)
            assert current() == expected
            fail[0] = False
        write(batch_id)
        write(batch_id)
        assert current() == expected
    assert log.epoch(spark) == 2
    os.rename(f"{scratch}/changes/epoch=1", f"{scratch}/unread")  # a read does not need what is folded
    assert current() == expected


def test_top_domains_and_alerts_go_on_after_a_restart(spark, data_dir, scratch):
    source, table = _two_file_source(data_dir, scratch)
    jobs_ = [(streams.start_top_domains, streams.read_top_domains, jobs.stream_top_domains),
             (streams.start_young_cookie_alerts, streams.read_young_cookie_alerts, jobs.stream_young_cookie_alerts)]

    def run():
        for i, (start, _, _) in enumerate(jobs_):
            paths = os.path.join(scratch, f"out{i}"), os.path.join(scratch, f"ckpt{i}")
            start(replay_records(spark, source), *paths, available_now=True).awaitTermination()

    run()
    pq.write_table(table.slice(1500), os.path.join(source, "b.parquet"))
    run()
    run()
    for i, (_, read, whole) in enumerate(jobs_):
        expected = [tuple(r) for r in whole(spark, f"{data_dir}/odd").collect()]
        assert_rows_match([tuple(r) for r in read(spark, os.path.join(scratch, f"out{i}")).collect()], expected)


def test_shared_ips_restart_does_not_double_count(spark, data_dir, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    table = pq.read_table(f"{data_dir}/sf0.001/topic_records.parquet")
    pq.write_table(table.slice(0, 150), os.path.join(source, "a.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        streams.start_shared_ips(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()

    run()
    pq.write_table(table.slice(150), os.path.join(source, "b.parquet"))
    run()
    run()
    all_records = spark.read.parquet(f"{data_dir}/sf0.001/topic_records.parquet")
    expected = parse_records(all_records).groupBy("ip").agg(F.count_distinct("guid"))
    got = streams.read_shared_ips(spark, out)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


def _two_file_source(data_dir, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    table = pq.read_table(f"{data_dir}/odd/topic_records.parquet")
    pq.write_table(table.slice(0, 1500), os.path.join(source, "a.parquet"))
    return source, table


def test_dedupe_restart_emits_each_payload_once(spark, data_dir, scratch):
    source, table = _two_file_source(data_dir, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        streams.start_dedupe_records(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()

    run()
    pq.write_table(table.slice(1500), os.path.join(source, "b.parquet"))
    run()
    run()
    got = [bytes(r["value"]) for r in streams.read_dedupe_records(spark, out).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {bytes(v) for v in table.column("value").to_pylist() if v is not None}


def test_views_per_minute_restart_does_not_double_count(spark, data_dir, scratch):
    source, table = _two_file_source(data_dir, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        streams.start_views_per_minute(replay_records(spark, source), out, ckpt, available_now=True).awaitTermination()

    run()
    pq.write_table(table.slice(1500), os.path.join(source, "b.parquet"))
    run()
    run()
    parsed = parse_records(spark.read.parquet(f"{data_dir}/odd/topic_records.parquet")).where("timeCreate IS NOT NULL")
    expected = parsed.groupBy(F.date_trunc("minute", "timeCreate").alias("w"), "domain").agg(
        F.count(F.lit(1)), F.count_distinct("guid"))
    got = streams.read_views_per_minute(spark, out)
    assert_rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])


@pytest.mark.parametrize("name", [
    "stream_dedupe_topic",
    "stream_shared_ips",
    "stream_top_domains",
    "stream_views_per_minute",
    "stream_visitor_sessions",
    "stream_young_cookie_alerts",
])
def test_table_of_several_files_gives_the_same_rows(spark, data_dir, scratch, name):
    table = pq.read_table(f"{data_dir}/sf0.001/topic_records.parquet")
    os.makedirs(f"{scratch}/topic_records.parquet")
    for i in range(2):
        pq.write_table(table.slice(i * 150, None if i else 150), f"{scratch}/topic_records.parquet/part-{i}.parquet")
    # Which copy of a payload stands for it is open.
    rows = lambda folder: [tuple(r) for r in getattr(jobs, name)(spark, folder).drop("partition", "offset", "timestamp").collect()]
    expected = rows(f"{data_dir}/sf0.001")
    assert expected
    assert_rows_match(rows(scratch), expected)
