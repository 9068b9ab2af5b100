"""The date-partitioned lake, streaming ingest from the topic, and topic checks."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pvlake.jobs import ingest as jobs
from pvlake.plans import ingest as ingest_plans
from pvlake.plans import topic
from pvlake.schema import LAKE_SCHEMA
from pvlake.sources.lake import read_lake, spread_by_size, write_lake
from pvlake.sources.topic import replay_records
from pvlake.streaming.ingest import start_lake_ingest
from tests import line_rules
from tests.oracle import assert_matches_sql, assert_rows_match, duck


def _parts(ts):
    return (ts.year, ts.month, ts.day) if ts else (None, None, None)


def test_backfill_keeps_every_row_in_its_date(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    got = jobs.lake_backfill_batch(spark, tables_dir)
    assert got.columns == [f.name for f in LAKE_SCHEMA.fields]
    rows = duck(tables_dir).execute("SELECT * FROM pageviews").fetchall()
    expected = [tuple(r) + _parts(r[0].astimezone(dt.timezone.utc) if r[0] else None) for r in rows]
    assert_rows_match([tuple(r) for r in got.collect()], expected)
    root = got.inputFiles()[0].split("/year=")[0].replace("file:", "")
    years = os.listdir(root)
    assert "year=__HIVE_DEFAULT_PARTITION__" in years
    month_dirs = os.listdir(os.path.join(root, "year=2024"))
    assert "month=3" in month_dirs


def _expected_records(tables_dir):
    values = duck(tables_dir).execute("SELECT value FROM topic_records").fetchall()
    out = []
    for (v,) in values:
        row = line_rules.parse(None if v is None else bytes(v).decode("utf-8", errors="replace"))
        out.append(row + _parts(row[0]))
    return out


def test_stream_ingest_writes_every_record(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    got = jobs.stream_ingest_topic(spark, tables_dir)
    assert got.columns == [f.name for f in LAKE_SCHEMA.fields]
    assert_rows_match([tuple(r) for r in got.collect()], _expected_records(tables_dir))


def test_reconciles_a_topic_table_of_several_files(spark, data_dir, scratch):
    table = pq.read_table(f"{data_dir}/sf0.001/topic_records.parquet")
    os.makedirs(f"{scratch}/topic_records.parquet")
    for i in range(2):
        pq.write_table(table.slice(i * 150, None if i else 150), f"{scratch}/topic_records.parquet/part-{i}.parquet")
    rows = jobs.ingest_reconcile(spark, scratch).collect()
    assert sum(r.lake_rows for r in rows) == sum(r.topic_rows for r in rows) == table.num_rows


def test_stream_restart_writes_each_record_once(spark, data_dir, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    table = pq.read_table(f"{data_dir}/sf0.001/topic_records.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "part-0.parquet"))
    lake, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")

    def run():
        start_lake_ingest(replay_records(spark, source), lake, ckpt, available_now=True).awaitTermination()

    run()
    assert read_lake(spark, lake).count() == half
    # A late view, a month before the rest, arriving in the second file.
    late = table.slice(half).to_pylist()
    # A made-up payload for a view a month before the rest.
    late[0]["value"] = ("2024-02-01 00:00:00" + "\t" * 23 + "late").encode()
    pq.write_table(pa.Table.from_pylist(late, schema=table.schema), os.path.join(source, "part-1.parquet"))
    run()
    run()
    lake_df = read_lake(spark, lake)
    assert lake_df.count() == table.num_rows
    assert lake_df.where("category = 'late'").select("year", "month", "day").collect()[0] == (2024, 2, 1)


def test_reconcile_flags_missing_rows(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.001"
    report = jobs.ingest_reconcile(spark, tables_dir)
    rows = report.collect()
    assert sum(r["topic_rows"] for r in rows) == 300 and all(r["missing"] == 0 for r in rows)
    records = spark.read.parquet(f"{tables_dir}/topic_records.parquet")
    lake = jobs.stream_ingest_topic(spark, tables_dir).where("day IS NULL OR day <> 5")
    with pytest.raises(RuntimeError):
        topic.assert_reconciled(topic.reconcile_lake(records, lake))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_topic_duplicates_match_sql(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.topic_duplicate_records(spark, tables_dir), tables_dir, topic.TOPIC_DUPLICATE_RECORDS_SQL)


def test_late_arrivals_match_rules(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    rows = duck(tables_dir).execute("SELECT \"timestamp\", value FROM topic_records").fetchall()
    days: dict = {}
    for ts, v in rows:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        view = line_rules.parse(None if v is None else bytes(v).decode("utf-8", errors="replace"))[0]
        lag = None if view is None else int(ts.timestamp()) - int(view.timestamp())
        d = days.setdefault(ts.date(), [0, 0, None])
        d[0] += 1
        if lag is not None and lag > 86400:
            d[1] += 1
            d[2] = lag if d[2] is None else max(d[2], lag)
    expected = [(k, *v) for k, v in days.items()]
    assert_rows_match([tuple(r) for r in jobs.late_arrivals(spark, tables_dir).collect()], expected)


def test_dedupe_matches_sql(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    assert_matches_sql(jobs.dedupe_pageviews(spark, tables_dir), tables_dir, ingest_plans.DEDUPE_PAGEVIEWS_SQL)


def test_batch_lake_refuses_a_stream_sink_folder(spark, data_dir, scratch):
    source = os.path.join(scratch, "records")
    os.makedirs(source)
    pq.write_table(pq.read_table(f"{data_dir}/sf0.001/topic_records.parquet"), os.path.join(source, "a.parquet"))
    lake, ckpt = os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt")
    start_lake_ingest(replay_records(spark, source), lake, ckpt, available_now=True).awaitTermination()
    pageviews = spark.read.parquet(f"{data_dir}/sf0.001/pageviews.parquet")
    with pytest.raises(ValueError):
        write_lake(pageviews, lake)
    write_lake(pageviews, os.path.join(scratch, "batch-lake"))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_spreading_by_size_shuffles_rows_once(spark):
    rows = spark.createDataFrame([(i, 2024, 3, i % 3) for i in range(30)], "n int, year int, month int, day int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        spread = spread_by_size(rows, 4)
        assert "SortMergeJoin" not in _plan(spread)
        assert sorted(r.n for r in spread.collect()) == list(range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
