"""Landed iCalendar files to dated events, as one Spark plan over a binary file scan.

Each file is one row (``path``, ``content``), as ``jobs.landing`` lands them.
Decoding, unfolding, splitting into events and field extraction are built-in string and regex
expressions, so files are parsed in parallel on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Language codes looked up as ``_<code>`` in the lower-cased file name, first match wins.
LANG_CODES = ["ca", "es", "en", "fr"]

EVENT_BLOCK = r"(?ms)^BEGIN:VEVENT[ \t]*$(.*?)^END:VEVENT[ \t]*$"
DTSTART_VALUE = r"(?m)^DTSTART[^:\n]*:([^\n]*)"
SUMMARY_VALUE = r"(?m)^SUMMARY[^:\n]*:([^\n]*)"


def decode_text(content: Column) -> Column:
    """UTF-8 text, or Latin-1 when the bytes are not valid UTF-8."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.decode(content, "UTF-8")) \
        .otherwise(F.decode(content, "ISO-8859-1"))


def unfold(text: Column) -> Column:
    """CRLF as LF, then continuation lines (leading space or tab) joined to the line before."""
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\n[ \t]", "")


def file_name(path: Column) -> Column:
    """The path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def lang_from_name(name: Column, codes=LANG_CODES) -> Column:
    """The first code found as ``_<code>`` in the lower-cased name, else ``unknown``."""
    lowered = F.lower(name)
    expr = F.lit("unknown")
    for code in reversed(codes):
        expr = F.when(lowered.contains(f"_{code}"), F.lit(code)).otherwise(expr)
    return expr


def event_date(value: Column) -> Column:
    """``YYYY-MM-DD``, else the first eight digits as ``YYYYMMDD``; time and zone ignored."""
    v = F.trim(value)
    dashed = F.regexp_extract(v, r"^(\d{4}-\d{2}-\d{2})$", 1)
    compact = F.regexp_extract(v, r"^(\d{8})", 1)
    return F.when(dashed != "", F.try_to_date(dashed, "yyyy-MM-dd")) \
        .when(compact != "", F.try_to_date(compact, "yyyyMMdd"))


def summary_text(value: Column) -> Column:
    """Escapes ``\\,`` ``\\;`` ``\\\\`` undone, outer white space trimmed."""
    unescaped = F.regexp_replace(value, r"\\([,;\\])", "$1")
    return F.regexp_replace(unescaped, r"^\s+|\s+$", "")


def parse_events(files: DataFrame) -> DataFrame:
    """Every dated event of every file: ``date``, ``name``, ``lang``, ``source_file``.

    Events without a start line or a readable date are dropped; a missing summary is ``''``.
    Repeats are kept (see ``distinct_events``).
    """
    text = unfold(decode_text(F.col("content")))
    blocks = files.select(file_name(F.col("path")).alias("source_file"),
                          F.explode(F.regexp_extract_all(text, F.lit(EVENT_BLOCK), 1)).alias("block"))
    has_start = F.regexp_extract(F.col("block"), DTSTART_VALUE, 0) != ""
    return (blocks.select(
                F.when(has_start, event_date(F.regexp_extract(F.col("block"), DTSTART_VALUE, 1))).alias("date"),
                summary_text(F.regexp_extract(F.col("block"), SUMMARY_VALUE, 1)).alias("name"),
                lang_from_name(F.col("source_file")).alias("lang"),
                "source_file")
            .where(F.col("date").isNotNull()))


def distinct_events(events: DataFrame, by=("date", "name", "lang")) -> DataFrame:
    """One row per key; ``source_file`` is the least file among its events."""
    by = list(by)
    return events.groupBy(*by).agg(F.min("source_file").alias("source_file"))


def events_by_scope(events: DataFrame, scope: str = "catalunya") -> DataFrame:
    """One row per (date, name) across languages, tagged with a constant scope."""
    return (distinct_events(events, ("date", "name"))
            .select("date", "name", F.lit(scope).alias("scope"), "source_file"))


def holiday_dates(events: DataFrame, lang: str | None = "es") -> DataFrame:
    """Distinct event dates (of one language when given), each flagged ``is_holiday`` 1."""
    if lang is not None and "lang" in events.columns:
        events = events.where(F.col("lang") == lang)
    return events.select("date").distinct().select("date", F.lit(1).alias("is_holiday"))


def calendar_summary(events: DataFrame) -> DataFrame:
    """Per language: files, events, distinct dates and date range."""
    return (events.groupBy("lang")
            .agg(F.count_distinct("source_file").alias("n_files"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct("date").alias("n_dates"),
                 F.min("date").alias("min_date"), F.max("date").alias("max_date")))
