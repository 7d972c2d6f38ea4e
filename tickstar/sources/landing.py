"""Landing folders: newline-delimited JSON files waiting to be loaded.

Each feed has its own landing folder (``prices``, ``companies``), so one
feed's loader can never pick up the other's files. Files are read line by line,
whatever their size, and lines are numbered from their place in the file.

A file loads all or nothing: one line that is not exactly one JSON object
rejects the whole file, and the rejection is recorded with its first bad line.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tickstar.functions import (is_json_object, is_numeric_text, json_field, json_nested_field,
                                strip_line)
from tickstar.functions.time import is_event_time

FEEDS = ("prices", "companies")


def feed_of(path: Column | str) -> Column:
    """``prices`` or ``companies`` from a landing path; NULL for other paths."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.rlike(r"(^|/)landing/prices/"), F.lit("prices"))
            .when(p.rlike(r"(^|/)landing/companies/"), F.lit("companies"))
            .when(p.rlike(r"(^|/)prices/"), F.lit("prices"))
            .when(p.rlike(r"(^|/)companies/"), F.lit("companies")))


def write_ndjson(df: DataFrame, folder: str, column: str = "value", prefix: str = "batch") -> str:
    """Write one column as gzip-compressed NDJSON into a new, uniquely named subfolder.

    Spark names every part file with the write's job id, and the subfolder
    name is new on every call, so no file name is ever reused. Returns the
    subfolder.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    target = f"{folder.rstrip('/')}/{prefix}-{stamp}-{uuid.uuid4().hex[:12]}"
    df.select(F.col(column).cast("string").alias("value")).write.option("compression", "gzip").text(target)
    return target


def relative_path(path: Column, base: str) -> Column:
    """A file URI as a path relative to the folder ``base`` (scheme and host ignored)."""
    scheme = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"
    bare_base = re.sub(scheme, "", base.rstrip("/"))
    bare = F.regexp_replace(path, scheme, "")
    return F.regexp_replace(bare, "^/*\\Q" + bare_base.lstrip("/") + "\\E/", "")


def placed_lines(files: DataFrame, base: str | None = None) -> DataFrame:
    """Lines of a text source with their place: ``file_path, block, line``.

    ``block`` is where the part of the file that a task reads begins.
    ``file_path`` is relative to ``base`` when given.
    """
    path = F.col("_metadata.file_path")
    return files.select((relative_path(path, base) if base else path).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(placed: DataFrame) -> DataFrame:
    """Number each file's lines from 1: ``file_path, line_no, line``.

    ``placed`` comes straight from ``placed_lines``, so a block's rows are consecutive in
    one partition. Only one row per block is shuffled to add up the lines before it.
    """
    rows = placed.select("file_path", "block", "line", F.monotonically_increasing_id().alias("_row"))
    blocks = rows.groupBy("file_path", "block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.join(starts, ["file_path", "block"])
            .select("file_path", (F.col("_row") + F.col("_shift") + 1).cast("int").alias("line_no"), "line"))


def read_lines(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Every line of every file under ``folder``: ``file_path, line_no, line``.

    Gzip files are decompressed by extension. The end of the last line starts no new one.
    """
    files = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    return number_lines(placed_lines(files, base))


def earliest_line(lines: DataFrame) -> Column:
    """Aggregate: a key's line from its earliest landing (``landed_at``, when the
    lines carry it), ties broken by the text so the choice is deterministic."""
    if "landed_at" in lines.columns:
        return F.min_by("line", F.struct("landed_at", "line"))
    return F.min("line")


def first_landing(lines: DataFrame) -> DataFrame:
    """Only the lines of each file's first landing.

    A path landed again with other content is a later version of a file that
    has already landed; loading once means the first version is the one that
    loads, as a file stream that has taken the path would skip the re-landing.
    Lines without ``landed_at`` are returned as they are.
    """
    if "landed_at" not in lines.columns:
        return lines
    first = lines.groupBy("file_path").agg(F.min("landed_at").alias("_first"))
    return (lines.join(first, "file_path").where(F.col("landed_at") == F.col("_first"))
            .drop("_first"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per distinct ``(file_path, line_no)``: feed, status and number of listings.

    A key listed with different text is classified by its earliest landing. The
    line is read without a leading byte-order mark and trailing white
    space. ``status`` is the first rule that applies: ``blank``, ``malformed``
    (not exactly one JSON object), ``bad_event_time`` (a price line whose
    event time is not a wall clock with an optional numeric offset),
    ``bad_market_cap`` (a profile whose market cap is not a number), else
    ``ok``. Also returns the cleaned ``record_content`` and ``ticker``.
    """
    per_line = (lines.groupBy("file_path", "line_no")
                .agg(earliest_line(lines).alias("line"), F.count(F.lit(1)).alias("copies")))
    clean = per_line.select("file_path", "line_no", "copies", feed_of("file_path").alias("feed"),
                            strip_line("line").alias("record_content"))
    valid = clean.withColumn("_object", is_json_object("record_content"))
    event_time = json_field("record_content", "event_time")
    market_cap = json_nested_field("record_content", "raw_data", "marketCap")
    status = (F.when(F.col("record_content") == "", F.lit("blank"))
              .when(~F.col("_object"), F.lit("malformed"))
              .when((F.col("feed") == "prices") & event_time.isNotNull() & ~is_event_time(event_time),
                    F.lit("bad_event_time"))
              .when((F.col("feed") == "companies") & market_cap.isNotNull() & ~is_numeric_text(market_cap),
                    F.lit("bad_market_cap"))
              .otherwise(F.lit("ok")))
    ticker = F.when(F.col("_object"), json_field("record_content", "ticker"))
    return valid.select("file_path", "line_no", "feed", status.alias("status"), "copies",
                        "record_content", ticker.alias("ticker"), F.col("_object").alias("is_valid"))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Each landed line with its file's verdict.

    Adds ``is_valid`` (one JSON object), ``blank`` and ``first_bad_line``: the
    lowest line number of the file that is neither blank nor one JSON object,
    NULL for a loadable file. The verdict is a per-file minimum, combined
    map-side and joined back (one row per file), so a large file is never
    gathered into one task.
    """
    clean = lines.withColumn("record_content", strip_line("line")).withColumn(
        "blank", F.col("record_content") == "")
    checked = clean.withColumn("is_valid", is_json_object("record_content"))
    bad_line = F.when(~F.col("blank") & ~F.col("is_valid"), F.col("line_no"))
    verdicts = checked.groupBy("file_path").agg(F.min(bad_line).alias("first_bad_line"))
    return checked.join(verdicts, "file_path")


def loadable_lines(lines: DataFrame, loaded_at: dt.datetime | Column) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into rows to load and rejected files.

    Returns (rows: ``feed, file_path, line_no, record_content, ingestion_time``,
    rejects: ``feed, file_path, first_bad_line``). Blank lines are skipped;
    every listing of a line is kept (deduplicating listings is the caller's
    choice). Content is not checked beyond being one JSON object.
    """
    at = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp")
    checked = file_verdicts(lines).withColumn("feed", feed_of("file_path"))
    rows = (checked.where(F.col("first_bad_line").isNull() & ~F.col("blank"))
            .select("feed", "file_path", "line_no", "record_content", at.alias("ingestion_time")))
    rejects = (checked.where(F.col("first_bad_line").isNotNull())
               .select("feed", "file_path", "first_bad_line").distinct())
    return rows, rejects


# Reference SQL (DuckDB, over ``landed_lines``) for the line checks: one row
# per (file_path, line_no), judged on its earliest landing, with the rules of
# ``classify_lines``. ``json_valid`` is strict about trailing content and
# accepts bare NaN/Infinity, like the Python check.
_CHECKED_LINES_SQL = r"""
WITH firsts AS (
    SELECT file_path, line_no, line, count(*) OVER (PARTITION BY file_path, line_no) AS copies
    FROM landed_lines
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY landed_at, line) = 1
), cleaned AS (
    SELECT file_path, line_no, copies,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '[ \t\n\x0B\f\r]+$', '') AS text,
           CASE WHEN regexp_matches(file_path, '(^|/)landing/prices/') THEN 'prices'
                WHEN regexp_matches(file_path, '(^|/)landing/companies/') THEN 'companies'
                WHEN regexp_matches(file_path, '(^|/)prices/') THEN 'prices'
                WHEN regexp_matches(file_path, '(^|/)companies/') THEN 'companies' END AS feed
    FROM firsts
), checked AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_valid
    FROM cleaned
)
"""

DECODED_LINES_SQL = _CHECKED_LINES_SQL + """
SELECT file_path, line_no, is_valid,
       CASE WHEN is_valid THEN json_extract_string(text, '$.ticker') END AS ticker
FROM checked
"""

LINE_STATUS_SQL = _CHECKED_LINES_SQL + r"""
SELECT file_path, line_no, feed,
       CASE WHEN text = '' THEN 'blank'
            WHEN NOT is_valid THEN 'malformed'
            WHEN feed = 'prices' AND json_extract_string(text, '$.event_time') IS NOT NULL
                 AND NOT regexp_matches(json_extract_string(text, '$.event_time'),
                                        '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:?\d{2})?$')
                THEN 'bad_event_time'
            WHEN feed = 'companies' AND json_extract_string(text, '$.raw_data.marketCap') IS NOT NULL
                 AND try_cast(try_cast(json_extract_string(text, '$.raw_data.marketCap') AS DECIMAL(38, 0))
                              AS BIGINT) IS NULL
                THEN 'bad_market_cap'
            ELSE 'ok' END AS status,
       copies
FROM checked
"""


def _loaded_lines_sql(source: str) -> str:
    return rf"""
WITH cleaned AS (
    SELECT file_path, line_no,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '[ \t\n\x0B\f\r]+$', '') AS text,
           CASE WHEN regexp_matches(file_path, '(^|/)landing/prices/') THEN 'prices'
                WHEN regexp_matches(file_path, '(^|/)landing/companies/') THEN 'companies'
                WHEN regexp_matches(file_path, '(^|/)prices/') THEN 'prices'
                WHEN regexp_matches(file_path, '(^|/)companies/') THEN 'companies' END AS feed
    FROM ({source}) AS listed
), checked AS (
    SELECT *, text = '' AS blank,
           CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS is_object
    FROM cleaned
), rejected AS (
    SELECT DISTINCT file_path FROM checked WHERE NOT blank AND NOT is_object
)
SELECT feed, file_path, line_no, text AS record_content, TIMESTAMP '2026-03-14 00:00:00' AS ingestion_time
FROM checked
WHERE NOT blank AND feed IS NOT NULL AND file_path NOT IN (SELECT file_path FROM rejected)
"""


# Every listing of every line of valid price files, loaded at 2026-03-14.
RAW_PRICE_LOAD_SQL = f"""
SELECT file_path, line_no, record_content, ingestion_time
FROM ({_loaded_lines_sql("SELECT file_path, line_no, line FROM landed_lines")}) AS loaded
WHERE feed = 'prices'
"""

# Each valid file as first landed, each line once, loaded at 2026-03-14.
FIRST_LANDINGS_SQL = """
SELECT file_path, line_no, min(line) AS line
FROM (SELECT * FROM landed_lines
      QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_path)) AS firsts
GROUP BY file_path, line_no
"""
LOADED_ONCE_SQL = _loaded_lines_sql(FIRST_LANDINGS_SQL)
