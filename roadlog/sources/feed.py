"""Landed feed lines and the raw records they hold.

A *landing* is one write of one feed file: the rows sharing
``(file_path, landed_at)``. A file may be landed more than once on its run
date (a rerun after a stopped landing); the latest landing replaces the
earlier ones. A run date's *snapshot* is every file of that date at its latest
landing.

Each line normally holds one JSON object (one incident record). A line may also
hold a JSON array of records, be blank, or be malformed (cut off, an HTML error
page). Parsing is done by Spark's JSON reader against a fixed all-text schema,
so it stays in the JVM and reads only the fields the jobs need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlog.sources.layers import cluster_by_partition

#: The eight record fields the feed documents, in the refined column order's spirit.
RAW_FIELDS = [
    "traffic_report_id",
    "published_date",
    "issue_reported",
    "latitude",
    "longitude",
    "address",
    "traffic_report_status",
    "traffic_report_status_date_time",
]
#: Fields the feed is known to send: the eight above plus the location point.
KNOWN_FIELDS = RAW_FIELDS + ["location"]

RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in KNOWN_FIELDS])
_LINE_SCHEMA = T.ArrayType(RECORD_SCHEMA)
# The parse schema carries one more field that no feed key can fill: it marks
# the stand-in record of a malformed line after the explode, so filters on it
# stay above the explode instead of re-parsing the line in the scan.
_MALFORMED = "\u0000malformed"
_PARSE_SCHEMA = T.ArrayType(T.StructType(RECORD_SCHEMA.fields + [T.StructField(_MALFORMED, T.BooleanType())]))

# Patterns of JSON values. All repetitions are possessive, so that long lines
# neither backtrack nor deepen the stack.
_STRING = r'"(?:[^"\\]|\\.)*+"'
#: How deeply objects and lists inside a record may be nested.
_DEPTH = 6


def _nested(depth: int) -> str:
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf"(?:\{{(?:[^{{}}\[\]\"]|{_STRING}{inner})*+\}}|\[(?:[^{{}}\[\]\"]|{_STRING}{inner})*+\])"


LANDING = ["file_path", "landed_at"]
RECORD_ID = ["file_path", "landed_at", "line_no", "element_no"]

_BLANK = r"^(?U)\s*$"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw layer table of landed lines."""
    return spark.read.parquet(path)


def is_blank(body: Column) -> Column:
    return body.rlike(_BLANK)


def _is_object(body: Column) -> Column:
    return F.ltrim(body, F.lit(" \t\r\n")).startswith("{")


def _parse(body: Column, schema: T.ArrayType, quote: bool = True) -> Column:
    """The records of a line, or null if it is anything but one JSON object or
    array of objects.

    The line is read as the value of a field, so that text after it breaks the
    syntax instead of being skipped. With ``quote``, bare numbers of the
    coordinate fields are quoted first: the reader would print ``31.007690`` as
    ``31.00769``.
    """
    quoted = F.regexp_replace(body, r'"(latitude|longitude)"\s*:\s*(-?[0-9][0-9.eE+\-]*)', '"$1":"$2"') if quote else body
    inner = F.when(_is_object(body), F.concat(F.lit("["), quoted, F.lit("]"))).otherwise(quoted)
    line = F.concat(F.lit('{"line":'), inner, F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(line, T.StructType([T.StructField("line", schema)]), strict)["line"]


def parse_line(body: Column) -> Column:
    """The line's records as ``array<struct<...9 text fields>>``.

    An object gives a one-element array, an array of objects gives its
    elements, and anything else (cut off, HTML, a bare value, text after the
    record) gives null. String values come back with escapes decoded; numbers
    and objects come back as JSON text.
    """
    return _parse(body, _LINE_SCHEMA)


def is_bad_line(body: Column) -> Column:
    """Whether a line is neither blank nor readable, as :func:`parse_lines` sees it."""
    return ~is_blank(body) & _parse(body, _LINE_SCHEMA, quote=False).isNull()


def landings(feed: DataFrame) -> DataFrame:
    """One row per landing: file_path, landed_at, run_date, lines."""
    return feed.groupBy(*LANDING).agg(
        F.min("run_date").alias("run_date"), F.count(F.lit(1)).alias("lines")
    )


def latest_landings(feed: DataFrame) -> DataFrame:
    """``(file_path, landed_at)`` of each file's latest landing.

    Aggregates with map-side combining, so a file with millions of lines
    costs one partial row per task before the shuffle.
    """
    return feed.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))


def snapshot_lines(feed: DataFrame, run_date=None) -> DataFrame:
    """Lines of the run dates' snapshots: every file at its latest landing.

    With ``run_date`` the scan is filtered first, so the predicate reaches the
    Parquet reader. The latest-landing keys are a small aggregate; the
    semi-join lets adaptive execution broadcast them once their size is known,
    and split a hot file's partition otherwise.
    """
    if run_date is not None:
        feed = feed.where(F.col("run_date") == F.lit(run_date).cast("date"))
    return feed.join(latest_landings(feed), LANDING, "left_semi")


def snapshot_lines_in_place(feed: DataFrame) -> DataFrame:
    """:func:`snapshot_lines` without a shuffle of the lines: the latest
    landings, one small row per file, go to every task. For jobs that only read
    the lines, or that deal them out by another key next."""
    return feed.join(F.broadcast(latest_landings(feed)), LANDING, "left_semi")


def snapshot_lines_by_date(feed: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Snapshot lines with those of a run date side by side, in even tasks (a
    backlog day takes several), for jobs that parse them and then work by run
    date. ``only`` lists the run dates to keep."""
    lines = snapshot_lines_in_place(feed)
    if only is not None:
        lines = lines.join(F.broadcast(only), "run_date", "left_semi")
    return cluster_by_partition(lines, ["run_date"])


def superseded_flag(feed: DataFrame) -> DataFrame:
    """Every line with ``superseded``: its file has a later landing."""
    latest = latest_landings(feed).withColumnRenamed("landed_at", "_latest")
    return feed.join(latest, "file_path", "left").withColumn(
        "superseded", F.col("landed_at") < F.col("_latest")
    ).drop("_latest")


def superseded_flag_for(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """``lines`` (a subset of ``feed``) with ``superseded`` computed against
    every landing in ``feed``."""
    latest = latest_landings(feed).withColumnRenamed("landed_at", "_latest")
    return lines.join(latest, "file_path", "left").withColumn(
        "superseded", F.coalesce(F.col("landed_at") < F.col("_latest"), F.lit(False))
    ).drop("_latest")


def records_with_text(body: Column) -> Column:
    """The line's records, each with its own text, as an array of ``record``
    and ``text``. A malformed line gives one stand-in record."""
    stand_in = F.array(F.struct(*[F.lit(None).cast("string").alias(n) for n in KNOWN_FIELDS], F.lit(True).alias(_MALFORMED)))
    records = F.coalesce(_parse(body, _PARSE_SCHEMA, quote=False), stand_in)
    texts = F.when(_is_object(body), F.array(body)).otherwise(
        F.regexp_extract_all(F.regexp_replace(body, r"^\s*\[", ""), F.lit(_nested(_DEPTH)), F.lit(0))
    )
    both = F.zip_with(records, texts, lambda r, t: F.struct(r.alias("record"), t.alias("text")))
    # A malformed line may hold more objects than its stand-in record.
    return F.filter(both, lambda x: x["record"].isNotNull() | x["text"].isNull())


def is_malformed(record: Column) -> Column:
    """Whether a record of :func:`records_with_text` stands for text that is none."""
    return F.coalesce(record[_MALFORMED], record.isNull())


def field_text(record: Column, text: Column, name: str) -> Column:
    """A field as the feed wrote it: a string's value with escapes decoded, and
    the very text of a number, object, list, true or false.

    The JSON reader prints those anew (``31.007690`` becomes ``31.00769``), so
    they are cut from the record's text, unless the value stands there as a
    plain string. Keys inside other values are passed over.
    """
    value = rf"(?:{_STRING}|{_nested(_DEPTH)}|[^\s,{{}}\[\]\"]++)"
    written = F.regexp_extract(text, rf'^\s*\{{\s*(?:{_STRING}\s*:\s*{value}\s*,\s*)*?"{name}"\s*:\s*({value})', 1)
    parsed = record[name]
    plain = parsed.isNull() | F.contains(text, F.concat(F.lit(f'"{name}":"'), parsed, F.lit('"')))
    return F.when(plain, parsed).when((written == "") | written.startswith('"'), parsed).otherwise(written)


def parse_lines(lines: DataFrame, keep=("run_date",)) -> DataFrame:
    """Raw records of landed lines, one row per record.

    Columns: the kept line columns, file_path, landed_at, line_no,
    element_no (1-based), the nine text fields and ``malformed``. A blank
    line gives no row; a malformed line gives one all-null row with
    ``malformed`` true; ``[]`` gives no row. String values keep their text
    with escapes decoded; numbers and objects keep the text of the line.
    """
    keep = [k for k in keep if k not in ("file_path", "landed_at", "line_no")]
    exploded = lines.where(~is_blank(F.col("body"))).select(
        *keep, "file_path", "landed_at", "line_no", F.posexplode(records_with_text(F.col("body"))).alias("_pos", "_found")
    )
    record, text = F.col("_found.record"), F.col("_found.text")
    return exploded.select(
        *keep,
        "file_path",
        "landed_at",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("element_no"),
        *[field_text(record, text, n).alias(n) for n in KNOWN_FIELDS],
        is_malformed(record).alias("malformed"),
    )


def snapshot_records(feed: DataFrame, run_date=None) -> DataFrame:
    """Readable records of the snapshots (one run date, or all), with run_date."""
    recs = parse_lines(snapshot_lines(feed, run_date))
    return recs.where(~F.col("malformed"))
