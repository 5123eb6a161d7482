"""Refine on hand-written records and the rule suite's pass and fail paths."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from roadlog.operators.refine import REFINED_COLUMNS, refine
from roadlog.sources import feed as rawfeed

# Made-up feed records covering the parsing and casing edge cases.
EDGE = [
    '{"traffic_report_id":"E1","published_date":"2023-09-29T14:05:09.000Z","issue_reported":"CRASH URGENT","latitude":"30.274061","longitude":"-97.743061","address":"100 N IH-35 NB/SB","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2023-09-29T14:45:00.000Z","location":{"type":"Point"}}',
    '{"traffic_report_id":"E2","published_date":"2023-10-01T00:00:00.987","issue_reported":"trfc hazd/ debris","address":"e 5TH  st","traffic_report_status_date_time":"2023-10-01T01:00:00","agency":"x"}',
    '{"traffic_report_id":"E3","published_date":"2023-12-31T23:30:00-06:00","issue_reported":"COLLISION/PRIVATE PROPERTY","latitude":"n/a","longitude":" -97.5 ","address":"O\'NEIL LN","traffic_report_status":"","traffic_report_status_date_time":"2024-01-01"}',
    '{"traffic_report_id":"E4","published_date":"09/29/2023 02:05:09 PM","latitude":"NaN","longitude":-97.25,"address":"","traffic_report_status":"archived"}',
    '{"traffic_report_id":"E1","published_date":"2023-02-28T08:00:00Z","issue_reported":"Crash Urgent","latitude":"0","longitude":"0","traffic_report_status":"ARCHIVED","traffic_report_status_date_time":"2023-02-30T00:00:00"}',
    '{"published_date":"2023-01-05T08:00:00Z","issue_reported":"loose livestock","latitude":"999","longitude":"-97.5","address":"fm 969","traffic_report_status":"ACTIVE","traffic_report_status_date_time":"2023-01-05T09:00:00Z"}',
]
EXPECTED = [
    ["E1", "2023-09-29 14:05:09", "Crash Urgent", "30.274061", "-97.74306", "100 N Ih-35 Nb/sb", "Active", "2023-09-29 14:45:00", "2023", "9.September"],
    ["E2", "2023-10-01 00:00:00.987", "Trfc Hazd/ Debris", "0.0", "0.0", "E 5th  St", "Undefine", "2023-10-01 01:00:00", "2023", "10.October"],
    ["E3", "2024-01-01 05:30:00", "Collision/private Property", "0.0", "-97.5", "O'neil Ln", "", "2024-01-01 00:00:00", "2024", "1.January"],
    ["E4", None, None, "NaN", "-97.25", "", "Archived", None, None, None],
    ["E1", "2023-02-28 08:00:00", "Crash Urgent", "0.0", "0.0", None, "Archived", None, "2023", "2.February"],
    [None, "2023-01-05 08:00:00", "Loose Livestock", "999.0", "-97.5", "Fm 969", "Active", "2023-01-05 09:00:00", "2023", "1.January"],
]


def edge_lines(spark, as_array=False):
    bodies = ["[" + ",".join(EDGE) + "]"] if as_array else EDGE
    rows = [("2024-01-02", "raw/20240102/incidents_000.json", i + 1, "2024-01-02 06:00:00", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "run_date string, file_path string, line_no bigint, landed_at string, body string") \
        .select(F.col("run_date").cast("date"), "file_path", "line_no", F.col("landed_at").cast("timestamp"), "body")


def refined_edge(spark, as_array=False):
    recs = rawfeed.parse_lines(edge_lines(spark, as_array))
    return refine(recs.orderBy("line_no", "element_no"))


@pytest.mark.parametrize("as_array", [False, True])
def test_refine_edge_records(spark, as_array):
    df = refined_edge(spark, as_array)
    assert df.columns == REFINED_COLUMNS
    got = [[None if v is None else str(v) for v in r] for r in
           df.select(*[F.col(c).cast("string") for c in REFINED_COLUMNS]).collect()]
    assert got == EXPECTED


def test_refine_has_no_shuffle(spark):
    plan = refine(rawfeed.parse_lines(edge_lines(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def _by_rule(df):
    return {r.rule_id: r for r in df.collect()}
