"""Raw lines to typed page views: parser rules, quarantine, profile and publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pvlake.jobs import ingest as jobs
from pvlake.plans.ingest import format_lines, null_profile, parse_lines, quarantine_lines
from pvlake.schema import PAGEVIEW_COLUMNS
from tests import line_rules
from tests.oracle import assert_rows_match, duck


def _lines(tables_dir):
    return duck(tables_dir).execute("SELECT file_name, line_no, line FROM log_lines").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_ingest_matches_rules(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    out = jobs.batch_ingest_logs(spark, tables_dir)
    assert out.columns == PAGEVIEW_COLUMNS
    expected = [line_rules.parse(line) for _, _, line in _lines(tables_dir)]
    assert_rows_match([tuple(r) for r in out.collect()], expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_rules(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    expected = [(f, n, line, line_rules.reason(line)) for f, n, line in _lines(tables_dir)]
    expected = [r for r in expected if r[3] is not None]
    got = jobs.quarantine_bad_lines(spark, tables_dir)
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_null_profile_matches_rules(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    lines = [line for _, _, line in _lines(tables_dir)]
    expected = []
    for pos, name, kind in line_rules.FIELDS:
        if kind == "str":
            continue
        bad = missing = 0
        for line in lines:
            parts = line.split("\t")
            if pos >= len(parts):
                missing += 1
            elif parts[pos].strip(line_rules.EDGE) != "" and line_rules.value(parts[pos], kind) is None:
                bad += 1
        expected.append((name, bad, missing, len(lines)))
    got = jobs.parse_null_profile(spark, tables_dir)
    assert_rows_match([tuple(r) for r in got.collect()], expected)


# Raw lines made up for the test: odd widths, blank, padded, signed and junk fields.
EDGE_LINES = [
    "\t".join(["2024-03-05 01:02:03"] + [str(i) for i in range(1, 30)]),  # 30 fields
    "\t".join(["2024-03-05", "", "7"] + ["x"] * 17),  # 20 fields: no category
    "",  # blank line
    "\t".join(['"2024-03-05', '"quoted', " 7 ", "+7", "007", "1.9", "-1.9", ".5", '"x', "1e3",
               "2147483648", "", "", "9223372036854775807", "", "", "", "", "-0", "f1", "f2", "f3", "f4",
               "cat\r"]),
    "\t".join(["2024-03-05T01:02:03+07:00", "1709600000", "", "", "", "", "", "", "", "", "", "", "", "",
               "", "", "", "", "", "", "", "", "", ""]),
    "\t".join(["05/03/2024", "2024-02-30 00:00:00"] + [""] * 22),
]


def test_parse_edge_lines(spark):
    df = spark.createDataFrame([(line,) for line in EDGE_LINES], "line string")
    got = [tuple(r) for r in parse_lines(df).collect()]
    assert got == [line_rules.parse(line) for line in EDGE_LINES]
    wide, short, blank, odd_numbers, zoned, bad_dates = got
    assert wide[19] == "23" and short[19] is None
    assert all(v is None for i, v in enumerate(blank) if i != 3) and blank[3] is None
    assert odd_numbers[0] is None and odd_numbers[1] is None and odd_numbers[8] == '"x'
    assert odd_numbers[2] == 7 and odd_numbers[3] == "+7" and odd_numbers[4] == 7
    assert odd_numbers[6] == -1 and odd_numbers[7] == 0 and odd_numbers[9] is None and odd_numbers[10] is None
    assert odd_numbers[13] == 9223372036854775807 and odd_numbers[18] == 0 and odd_numbers[19] == "cat\r"
    assert zoned[0].isoformat() == "2024-03-04T18:02:03" and zoned[1] is None
    assert bad_dates[0] is None and bad_dates[1] is None


def test_quarantine_reasons_in_order(spark):
    df = spark.createDataFrame([("a", i, line) for i, line in enumerate(EDGE_LINES)],
                               "file_name string, line_no long, line string")
    got = {r["line_no"]: r["reason"] for r in quarantine_lines(df).collect()}
    assert got == {1: "short", 2: "blank", 3: "bad_time", 5: "bad_time"}


def test_null_profile_counts_missing(spark):
    df = spark.createDataFrame([(line,) for line in EDGE_LINES], "line string")
    rows = {r["column_name"]: r for r in null_profile(df).collect()}
    assert rows["timeCreate"]["missing_fields"] == 0
    assert rows["geographic"]["missing_fields"] == 1
    assert rows["cookieCreate"]["bad_fields"] == 4
    assert {r["lines"] for r in rows.values()} == {len(EDGE_LINES)}


def test_publish_records_are_exact_bytes(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    got = jobs.publish_log_lines(spark, tables_dir)
    assert got.columns == ["topic", "key", "value"]
    rows = got.collect()
    assert {r["topic"] for r in rows} == {"pageview-raw"} and all(r["key"] is None for r in rows)
    assert sorted(bytes(r["value"]) for r in rows) == sorted(line.encode("utf-8") for _, _, line in _lines(tables_dir))


def test_ingest_log_folder_keeps_carriage_returns(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    # Made-up lines: one full line ending in a carriage return, a blank one and junk.
    lines = ["\t".join(["2024-03-05 01:02:03"] + ["1"] * 22 + ["news\r"]), "", "junk"]
    with open(os.path.join(folder, "a.log"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "_skipped.log"), "w") as f:
        f.write("ignored\n")
    out = os.path.join(scratch, "table")
    jobs.ingest_log_folder(spark, folder, out)
    rows = spark.read.parquet(out).orderBy(F.col("category").asc_nulls_last()).collect()
    assert len(rows) == 3 and rows[0]["category"] == "news\r"
    with pytest.raises(Exception):
        jobs.ingest_log_folder(spark, folder, out)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_edge_lines_in_both_ansi_modes(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(line,) for line in EDGE_LINES], "line string")
        assert [tuple(r) for r in parse_lines(df).collect()] == [line_rules.parse(line) for line in EDGE_LINES]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_rows_to_lines_and_back(spark, data_dir):
    pageviews = spark.read.parquet(f"{data_dir}/odd/pageviews.parquet")
    text = [f.name for f in pageviews.schema.fields if f.dataType.simpleString() == "string"]
    expected = pageviews.select(*[F.coalesce(c, F.lit("")).alias(c) if c in text else F.col(c)
                                  for c in pageviews.columns])
    back = parse_lines(format_lines(pageviews))
    assert back.columns == pageviews.columns
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
