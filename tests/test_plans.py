"""Physical plans: built-in expressions only, filters and columns pushed to the scan."""

from __future__ import annotations

import re

import pytest

from pvlake.jobs import reports as jobs


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


REPORTS = [
    jobs.top_domains, jobs.top_locations, jobs.referrer_share, jobs.favourite_domain, jobs.shared_ips,
    jobs.young_cookies, jobs.favourite_url_daily, jobs.daily_traffic, jobs.visitor_sessions,
    jobs.rolling_active_visitors, jobs.category_breakdown, jobs.approx_shared_ips,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_run_without_python(spark, data_dir, job, capsys):
    text = plan(job(spark, f"{data_dir}/sf0.001"), capsys)
    assert "Python" not in text and "ArrowEval" not in text


def test_location_filter_reaches_the_scan(spark, data_dir, capsys):
    text = plan(jobs.top_locations(spark, f"{data_dir}/sf0.001"), capsys)
    assert "GreaterThan(locId,1)" in text
    assert "ReadSchema: struct<locId:int,guid:bigint>" in text


def test_top_domains_reads_two_columns_once(spark, data_dir, capsys):
    text = plan(jobs.top_domains(spark, f"{data_dir}/sf0.001"), capsys)
    assert "ReadSchema: struct<domain:string,guid:bigint>" in text
    assert scans(text) == 1
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [jobs.referrer_share, jobs.favourite_domain, jobs.referrer_share_by_domain])
def test_single_scan_reports(spark, data_dir, job, capsys):
    text = plan(job(spark, f"{data_dir}/sf0.001"), capsys)
    assert scans(text) == 1


def test_favourite_domain_limits_rows_before_the_shuffle(spark, data_dir, capsys):
    text = plan(jobs.favourite_domain(spark, f"{data_dir}/sf0.001"), capsys)
    assert text.count("WindowGroupLimit") >= 2


def test_sessions_split_each_visitor_by_time_bucket(spark, data_dir, capsys):
    text = plan(jobs.visitor_sessions(spark, f"{data_dir}/sf0.001"), capsys)
    first_shuffle = re.search(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert first_shuffle and "guid" in first_shuffle.group(1) and "_bucket" in first_shuffle.group(1)


def test_referers_of_page_views_are_grouped_once_for_ads(spark, data_dir, capsys):
    text = plan(jobs.ad_views_by_referrer(spark, f"{data_dir}/sf0.001"), capsys)
    views = re.findall(r"ReadSchema: struct<(timeCreate.*guid.*)>", text)
    assert len(views) > 1 and sum("referer" in columns for columns in views) == 1


def test_only_known_page_views_are_carried_to_later_ads(spark, data_dir, capsys):
    text = plan(jobs.ad_views_by_referrer(spark, f"{data_dir}/sf0.001"), capsys)
    assert re.search(r"Condition : .*isnotnull\(_carried#", text)
