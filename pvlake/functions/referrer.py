"""Referrer classification.

Patterns are Java regular expressions matched unanchored and
case-sensitively against the whole referring URL, as ``rlike`` does: a dot
matches any character, so ``google.com`` also matches ``google-com``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two traffic sources of the referrer-share report, label to pattern,
# in report order.
SEARCH_AND_SOCIAL: list[tuple[str, str]] = [
    ("Google", "google.com|com.google"),
    ("Facebook", "facebook.com"),
]

# Host part of a URL: after the first "://", up to "/", "?", "#" or the end.
_HOST = r"(?s)^.*?://([^/?#]*)"


def matches(referer: Column | str, pattern: str) -> Column:
    """True when the referer contains a match of ``pattern``; NULL never matches."""
    c = F.col(referer) if isinstance(referer, str) else referer
    return F.coalesce(c.rlike(pattern), F.lit(False))


def referer_host(referer: Column | str = "referer") -> Column:
    """Lower-cased host of a referring URL.

    NULL when the referer is NULL, has no "://" or has an empty host.
    """
    c = F.col(referer) if isinstance(referer, str) else referer
    host = F.lower(F.regexp_extract(c, _HOST, 1))
    return F.when(c.contains("://") & (host != ""), host)


def node_name(name: Column) -> Column:
    """Normalised host or domain name: lower case, trimmed, one trailing dot dropped."""
    trimmed = F.regexp_replace(F.lower(name), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\.$", "")
