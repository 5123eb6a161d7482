"""The refine step: raw text records to the 10-column refined snapshot.

All work is per row (narrow), so refining never shuffles and runs as one
code-generated stage between the scan and the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.functions import (
    calendar_year,
    month_label,
    parse_coordinate,
    parse_report_time,
    title_case,
)

#: Refined columns, in order.
REFINED_COLUMNS = [
    "traffic_report_id",
    "published_date",
    "issue_reported",
    "latitude",
    "longitude",
    "address",
    "traffic_report_status",
    "traffic_report_status_date_time",
    "year",
    "month",
]

#: Status given to records that carry none (this spelling is part of the data).
UNDEFINED_STATUS = "Undefine"

#: Types of the refined columns, for reading layers that may hold no rows.
REFINED_SCHEMA = (
    "traffic_report_id string, published_date timestamp, issue_reported string, latitude float, longitude float, address string, "
    "traffic_report_status string, traffic_report_status_date_time timestamp, year int, month string"
)


def refined_columns(prefix: str = "") -> dict:
    """The refined columns as expressions over the raw text fields."""
    col = lambda n: F.col(prefix + n)
    published = parse_report_time(col("published_date"))
    return {
        "traffic_report_id": col("traffic_report_id"),
        "published_date": published,
        "issue_reported": title_case(col("issue_reported")),
        "latitude": parse_coordinate(col("latitude")),
        "longitude": parse_coordinate(col("longitude")),
        "address": title_case(col("address")),
        "traffic_report_status": F.coalesce(
            title_case(col("traffic_report_status")), F.lit(UNDEFINED_STATUS)
        ),
        "traffic_report_status_date_time": parse_report_time(
            col("traffic_report_status_date_time")
        ),
        "year": calendar_year(published),
        "month": month_label(published),
    }


def refine(records: DataFrame, keep=()) -> DataFrame:
    """Refine raw records: parsed coordinates and times, title-cased text,
    default status, year and month label. ``keep`` names extra columns (such
    as run_date or the record identity) to carry in front. Location and any
    other field are dropped. One output row per input row."""
    exprs = refined_columns()
    return records.select(*keep, *[exprs[n].alias(n) for n in REFINED_COLUMNS])
