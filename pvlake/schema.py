"""Column layout of page views, raw log lines and topic records.

A raw log line is a tab-separated record with no header, quoting or
escaping.  Twenty of its fields are kept; their positions and types are
listed once here and every reader, parser and writer builds on this list.
"""

from __future__ import annotations

from pyspark.sql import types as T

# (position in the raw line, column name, Spark type) of the kept fields.
# Positions 19-22 are ad-slot fillers that the page-view table drops.
PAGEVIEW_FIELDS: list[tuple[int, str, T.DataType]] = [
    (0, "timeCreate", T.TimestampType()),
    (1, "cookieCreate", T.TimestampType()),
    (2, "browserCode", T.IntegerType()),
    (3, "browserVer", T.StringType()),
    (4, "osCode", T.IntegerType()),
    (5, "osVer", T.StringType()),
    (6, "ip", T.LongType()),
    (7, "locId", T.IntegerType()),
    (8, "domain", T.StringType()),
    (9, "siteId", T.IntegerType()),
    (10, "cId", T.IntegerType()),
    (11, "path", T.StringType()),
    (12, "referer", T.StringType()),
    (13, "guid", T.LongType()),
    (14, "flashVersion", T.StringType()),
    (15, "jre", T.StringType()),
    (16, "sr", T.StringType()),
    (17, "sc", T.StringType()),
    (18, "geographic", T.IntegerType()),
    (23, "category", T.StringType()),
]

# A complete line carries at least this many tab-separated fields.
FULL_LINE_FIELDS = 24

PAGEVIEW_COLUMNS: list[str] = [name for _, name, _ in PAGEVIEW_FIELDS]

PAGEVIEW_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for _, name, dtype in PAGEVIEW_FIELDS]
)

# Columns typed as numbers or timestamps: the ones a bad field turns into NULL.
TYPED_FIELDS: list[tuple[int, str, T.DataType]] = [
    f for f in PAGEVIEW_FIELDS if not isinstance(f[2], T.StringType)
]

# Partition columns of the page-view lake, derived from timeCreate.
LAKE_PARTITIONS: list[str] = ["year", "month", "day"]

LAKE_SCHEMA = T.StructType(
    PAGEVIEW_SCHEMA.fields
    + [T.StructField(c, T.IntegerType(), True) for c in LAKE_PARTITIONS]
)

# Rows as a message-topic source yields them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# The topic the collectors publish raw lines to.
DEFAULT_TOPIC = "pageview-raw"
