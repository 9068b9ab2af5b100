"""Every report against its SQL statement, on clean and on odd tables."""

from __future__ import annotations

import pytest

from pvlake.jobs import reports as jobs
from pvlake.plans import breakdowns, traffic, visitors
from tests.oracle import assert_matches_sql

# (job, SQL of what it returns, whether row order is part of the result)
CASES = [
    (jobs.top_domains, traffic.TOP_DOMAINS_SQL, True),
    (jobs.top_domains_distinct, traffic.TOP_DOMAINS_DISTINCT_SQL, True),
    (jobs.top_locations, traffic.TOP_LOCATIONS_SQL, True),
    (jobs.top_locations_distinct, traffic.TOP_LOCATIONS_DISTINCT_SQL, True),
    (jobs.referrer_share, traffic.REFERRER_SHARE_SQL, True),
    (jobs.referrer_share_by_source, traffic.REFERRER_SHARE_BY_SOURCE_SQL, False),
    (jobs.referrer_share_daily, traffic.REFERRER_SHARE_DAILY_SQL, False),
    (jobs.referrer_share_by_domain, traffic.REFERRER_SHARE_BY_DOMAIN_SQL, False),
    (jobs.top_referrer_hosts, traffic.TOP_REFERRER_HOSTS_SQL, True),
    (jobs.top_domains_per_day, traffic.TOP_DOMAINS_PER_DAY_SQL, False),
    (jobs.top_domains_per_location, traffic.TOP_DOMAINS_PER_LOCATION_SQL, False),
    (jobs.top_paths_per_domain, traffic.TOP_PATHS_PER_DOMAIN_SQL, False),
    (jobs.favourite_domain, visitors.FAVOURITE_DOMAIN_SQL, False),
    (jobs.favourite_domain_sql, visitors.FAVOURITE_DOMAIN_SQL, False),
    (jobs.favourite_domain_daily, visitors.FAVOURITE_DOMAIN_DAILY_SQL, False),
    (jobs.favourite_url_daily, visitors.FAVOURITE_URL_DAILY_SQL, False),
    (jobs.shared_ips, visitors.SHARED_IPS_SQL, True),
    (jobs.young_cookies, visitors.YOUNG_COOKIES_SQL, False),
    (jobs.young_cookies_30min, visitors.YOUNG_COOKIES_30MIN_SQL, False),
    (jobs.young_cookie_visitors, visitors.YOUNG_COOKIE_VISITORS_SQL, False),
    (jobs.visitor_summary, visitors.VISITOR_SUMMARY_SQL, False),
    (jobs.cross_domain_visitors, visitors.CROSS_DOMAIN_VISITORS_SQL, False),
    (jobs.bot_candidates, visitors.BOT_CANDIDATES_SQL, False),
    (jobs.daily_traffic, breakdowns.DAILY_TRAFFIC_SQL, False),
    (jobs.domain_daily_traffic, breakdowns.DOMAIN_DAILY_TRAFFIC_SQL, False),
    (jobs.hourly_domain_views, breakdowns.HOURLY_DOMAIN_VIEWS_SQL, False),
    (jobs.category_breakdown, breakdowns.CATEGORY_BREAKDOWN_SQL, False),
    (jobs.device_breakdown, breakdowns.DEVICE_BREAKDOWN_SQL, False),
    (jobs.views_rollup, breakdowns.VIEWS_ROLLUP_SQL, False),
    (jobs.weekday_hour_pivot, breakdowns.WEEKDAY_HOUR_PIVOT_SQL, False),
    (jobs.campaign_reach_frequency, breakdowns.CAMPAIGN_REACH_FREQUENCY_SQL, False),
    (jobs.site_campaign_matrix, breakdowns.SITE_CAMPAIGN_MATRIX_SQL, False),
    (jobs.subnet_traffic, breakdowns.SUBNET_TRAFFIC_SQL, False),
    (jobs.cookie_age_buckets, breakdowns.COOKIE_AGE_BUCKETS_SQL, False),
    (jobs.new_visitor_share_daily, breakdowns.NEW_VISITOR_SHARE_DAILY_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, folder, job, sql, ordered):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql, ordered=ordered)
