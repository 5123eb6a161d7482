"""Column expressions used by the refine step and the reports.

Every function here takes and returns ``pyspark.sql.Column`` objects and is
built from Spark built-ins, so it runs inside whole-stage code generation.
"""

from roadlog.functions.text import canonical_address, canonical_issue, title_case
from roadlog.functions.numbers import coordinate_is_readable, parse_coordinate, parse_coordinate_double
from roadlog.functions.times import month_label, month_number, parse_report_time, calendar_year

__all__ = [
    "canonical_address",
    "canonical_issue",
    "title_case",
    "coordinate_is_readable",
    "parse_coordinate",
    "parse_coordinate_double",
    "parse_report_time",
    "calendar_year",
    "month_label",
    "month_number",
]
