"""Raw log lines to typed page views.

The same parse serves batch files and the record stream: every line gives
exactly one row, a bad field gives NULL, and nothing is dropped or
deduplicated.  All of it is narrow (no shuffle), so ingest scales with the
number of input splits or topic partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.parse import field, is_bad_value, parse_value, split_fields, trim_edges
from pvlake.functions.time import date_parts
from pvlake.schema import FULL_LINE_FIELDS, PAGEVIEW_FIELDS, TYPED_FIELDS

_FIELDS = "_fields"


def parse_lines(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Type each raw line as one page view.

    Positions 0-18 and 23 of the tab-separated line become the 20 page-view
    columns; later fields are ignored and a missing field is NULL.  String
    columns keep the field exactly as sent, including '' and a trailing
    carriage return.  ``keep`` names input columns carried through in front.
    """
    keep = keep or []
    split = lines.select(*keep, split_fields(column).alias(_FIELDS))
    typed = [
        parse_value(field(F.col(_FIELDS), pos), dtype).alias(name)
        for pos, name, dtype in PAGEVIEW_FIELDS
    ]
    return split.select(*keep, *typed)


def format_lines(pageviews: DataFrame) -> DataFrame:
    """Typed page views back in raw-line form, one ``line`` per row.

    Fields are joined with tabs in line order, with empty ad-slot fillers at
    positions 19-22; NULL becomes an empty field.  Useful to replay a table
    through the topic or the text ingest: parsing the lines gives the rows
    back, except that a NULL text field returns as ''.
    """
    by_position = {pos: name for pos, name, _ in PAGEVIEW_FIELDS}
    fields = [
        F.coalesce(F.col(by_position[pos]).cast("string"), F.lit("")) if pos in by_position else F.lit("")
        for pos in range(FULL_LINE_FIELDS)
    ]
    return pageviews.select(F.concat_ws("\t", *fields).alias("line"))


def decode_payload(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to text lines: the value as UTF-8 in a ``line`` column.

    A NULL value stays NULL and parses to a row of NULLs.  Invalid UTF-8
    bytes decode to replacement characters, which no number or time accepts.
    """
    keep = keep or []
    return records.select(*keep, F.col("value").cast("string").alias("line"))


def with_date_parts(pageviews: DataFrame) -> DataFrame:
    """Add the lake partition columns year, month and day of timeCreate."""
    return pageviews.withColumns(date_parts("timeCreate"))


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to page views with their date parts."""
    return with_date_parts(parse_lines(decode_payload(records, keep), keep=keep))


def dedupe_pageviews(pageviews: DataFrame) -> DataFrame:
    """Each distinct row once: all columns equal, NULL equal to NULL, text as stored.

    Copies are dropped by a hash aggregation that first deduplicates within
    each input split, so a row shipped many times is shuffled once per split.
    """
    return pageviews.distinct()


def _reason(fields: Column, line: Column) -> Column:
    n_fields = F.size(fields)
    time_field = field(fields, 0)
    bad_number = F.lit(False)
    for pos, _, dtype in TYPED_FIELDS:
        if pos == 0:
            continue
        if dtype.typeName() in ("integer", "long"):
            bad_number = bad_number | F.coalesce(is_bad_value(field(fields, pos), dtype), F.lit(False))
    return (
        F.when(trim_edges(line) == "", F.lit("blank"))
        .when(n_fields < FULL_LINE_FIELDS, F.lit("short"))
        .when(parse_value(time_field, PAGEVIEW_FIELDS[0][2]).isNull(), F.lit("bad_time"))
        .when(bad_number, F.lit("bad_number"))
    )


def quarantine_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that cannot be ingested cleanly, with the first reason that applies.

    Reasons, in order: 'blank' (only white space and control characters),
    'short' (fewer than 24 fields), 'bad_time' (timeCreate does not parse),
    'bad_number' (an integer field is present and non-blank but does not
    parse).  Other lines are not returned; they go to the page-view table.
    """
    return (
        lines.withColumn("reason", _reason(split_fields(column), F.col(column)))
        .where(F.col("reason").isNotNull())
    )


def first_copies(lines: DataFrame, position: Sequence[str] = ("file_name", "line_no"), column: str = "line") -> DataFrame:
    """Each distinct text among the clean lines once, with the position at which it comes first.

    Clean lines are those that ``quarantine_lines`` leaves out. Texts are
    equal character for character; a text that was shipped many times is
    reduced within each input split before the shuffle.
    """
    clean = lines.where(_reason(split_fields(column), F.col(column)).isNull())
    return clean.groupBy(column).agg(F.min(F.struct(*position)).alias("_first")).select("_first.*", column)


def null_profile(lines: DataFrame, column: str = "line") -> DataFrame:
    """Per typed column, how many lines carry a value the parser turns into NULL.

    ``bad_fields`` counts lines whose field exists and is non-blank yet parses
    to NULL; ``missing_fields`` counts lines too short to have the field;
    ``lines`` is the number of input lines.  One aggregation pass.
    """
    fields = F.col(_FIELDS)
    n_fields = F.size(fields)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for pos, name, dtype in TYPED_FIELDS:
        aggs.append(F.count_if(F.coalesce(is_bad_value(field(fields, pos), dtype), F.lit(False))).alias(f"bad_{name}"))
        aggs.append(F.count_if(n_fields <= pos).alias(f"missing_{name}"))
    totals = lines.select(split_fields(column).alias(_FIELDS)).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"bad_{name}").alias("bad_fields"),
            F.col(f"missing_{name}").alias("missing_fields"),
            F.col("lines").alias("lines"),
        )
        for _, name, _ in TYPED_FIELDS
    ])
    return totals.select(F.inline(rows))


DEDUPE_PAGEVIEWS_SQL = """
SELECT DISTINCT * FROM pageviews
"""
