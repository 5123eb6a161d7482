"""Report times for incidents whose own time texts are in another form or missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.functions.times import parse_us_time
from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.operators.state import ORDER, latest_by_id
from roadlog.sources import feed as rawfeed

TIMES = {"published_date": "published_source", "traffic_report_status_date_time": "status_source"}


def repaired_times(feed: DataFrame) -> DataFrame:
    """Both times of every incident of the current state, each with its source.

    ``reported`` times are the ones that the current state has. Failing that,
    the text of the same record may hold a time in US form (``us_form``), and
    the publication time may stand in the report id, as seconds after its last
    underscore (``id``). Otherwise the time is null and its source ``none``.
    """
    texts = {c: f"{c}_text" for c in TIMES}
    records = rawfeed.snapshot_records(feed).withColumns({t: F.col(c) for c, t in texts.items()})
    latest = latest_by_id(refine(records, keep=[*ORDER, *texts.values()]), payload=[*REFINED_COLUMNS, *texts.values()], count_as=None)
    seconds = F.regexp_extract("traffic_report_id", r"_([0-9]{10})\z", 1).try_cast("bigint")
    columns = []
    for name, source in TIMES.items():
        found = {"reported": F.col(name), "us_form": parse_us_time(F.col(texts[name]))}
        if name == "published_date":
            found["id"] = F.timestamp_seconds(seconds)
        columns.append(F.coalesce(*found.values()).alias(name))
        columns.append(F.coalesce(*[F.when(t.isNotNull(), s) for s, t in found.items()], F.lit("none")).alias(source))
    return latest.select("traffic_report_id", *columns)
