"""Report jobs over a folder of tables.

Each job takes a session and the folder holding ``pageviews.parquet`` (and
the other tables it reads), runs in UTC, and returns the report as a lazy
DataFrame.  Nothing is collected: the caller decides whether to show,
write or count it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.plans import ads, anomalies, approx, audience, breakdowns, graphs, interests, models, sessions, traffic, visitors
from pvlake.session import use_utc
from pvlake.sources import tables


def _pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.pageviews(use_utc(spark), tables_dir)


# Traffic reports.

def top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_domains(_pageviews(spark, tables_dir))


def top_domains_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_domains(_pageviews(spark, tables_dir), distinct=True)


def top_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_locations(_pageviews(spark, tables_dir))


def top_locations_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_locations(_pageviews(spark, tables_dir), distinct=True)


def referrer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.referrer_share(_pageviews(spark, tables_dir))


def referrer_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.referrer_share_by_source(
        _pageviews(spark, tables_dir), tables.referrer_sources(spark, tables_dir)
    )


def referrer_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.referrer_share_daily(_pageviews(spark, tables_dir))


def referrer_share_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.referrer_share_by_domain(_pageviews(spark, tables_dir))


def top_referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_referrer_hosts(_pageviews(spark, tables_dir))


def top_domains_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_domains_per_day(_pageviews(spark, tables_dir))


def top_domains_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_domains_per_location(_pageviews(spark, tables_dir))


def top_paths_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.top_paths_per_domain(_pageviews(spark, tables_dir))


# Visitor reports.

def favourite_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.favourite_domain(_pageviews(spark, tables_dir))


def favourite_domain_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.favourite_domain_sql(_pageviews(spark, tables_dir))


def favourite_domain_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.favourite_domain_daily(_pageviews(spark, tables_dir))


def favourite_url_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.favourite_url_daily(_pageviews(spark, tables_dir))


def shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.shared_ips(_pageviews(spark, tables_dir))


def young_cookies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.young_cookies(_pageviews(spark, tables_dir))


def young_cookies_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.young_cookies(_pageviews(spark, tables_dir), max_age_seconds=visitors.THIRTY_MINUTES)


def young_cookie_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.young_cookie_visitors(_pageviews(spark, tables_dir))


def visitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.visitor_summary(_pageviews(spark, tables_dir))


def cross_domain_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.cross_domain_visitors(_pageviews(spark, tables_dir))


def bot_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visitors.bot_candidates(_pageviews(spark, tables_dir))


# Breakdowns.

def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.daily_traffic(_pageviews(spark, tables_dir))


def domain_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.domain_daily_traffic(_pageviews(spark, tables_dir))


def hourly_domain_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.hourly_domain_views(_pageviews(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_breakdown(_pageviews(spark, tables_dir))


def device_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.device_breakdown(_pageviews(spark, tables_dir))


def views_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.views_rollup(_pageviews(spark, tables_dir))


def weekday_hour_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.weekday_hour_pivot(_pageviews(spark, tables_dir))


def campaign_reach_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.campaign_reach_frequency(_pageviews(spark, tables_dir))


def site_campaign_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.site_campaign_matrix(_pageviews(spark, tables_dir))


def subnet_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.subnet_traffic(_pageviews(spark, tables_dir))


def cookie_age_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.cookie_age_buckets(_pageviews(spark, tables_dir))


def new_visitor_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.new_visitor_share_daily(_pageviews(spark, tables_dir))


def traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.traffic_anomalies(_pageviews(spark, tables_dir))


# Sessions and audience.

def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.visitor_sessions(_pageviews(spark, tables_dir))


def session_stats_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_stats_by_domain(_pageviews(spark, tables_dir))


def landing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.landing_pages(_pageviews(spark, tables_dir))


def rolling_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.rolling_active_visitors(_pageviews(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.new_vs_returning_daily(_pageviews(spark, tables_dir))


def cookie_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.cookie_cohort_retention(_pageviews(spark, tables_dir))


def session_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_sources(_pageviews(spark, tables_dir), tables.referrer_sources(spark, tables_dir))


def audience_reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audience.audience_reach_plan(_pageviews(spark, tables_dir))


def visitor_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interests.visitor_interests(_pageviews(spark, tables_dir))


# Models.

def visitor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visitor_segments(_pageviews(spark, tables_dir))


def return_visit_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.return_visit_model(_pageviews(spark, tables_dir))


# Approximate reports.

def approx_shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_shared_ips(_pageviews(spark, tables_dir))


def approx_domain_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_domain_daily_visitors(_pageviews(spark, tables_dir))


def approx_cookie_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_cookie_age_quantiles(_pageviews(spark, tables_dir))


def approx_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_domains(_pageviews(spark, tables_dir))


# Graphs.

def visitor_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.visitor_identity_groups(_pageviews(spark, tables_dir))


def domain_referral_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.domain_referral_rank(_pageviews(spark, tables_dir))


def domain_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.domain_overlap(_pageviews(spark, tables_dir))


# Ads.

def ad_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_view_counts(tables.read_table(spark, tables_dir, "ad_events"))


def ad_repeat_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_repeat_exposure(tables.read_table(spark, tables_dir, "ad_events"))


def ad_views_by_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ads.ad_views_by_referrer(tables.read_table(spark, tables_dir, "ad_events"), _pageviews(spark, tables_dir),
                                    tables.referrer_sources(spark, tables_dir))


def ad_view_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.ad_view_model(tables.read_table(spark, tables_dir, "ad_events"))
