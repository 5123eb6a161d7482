"""Validation of stored snapshots, found by their paths."""

from __future__ import annotations

import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlog.operators import quality
from roadlog.sources.layers import find_files

#: A snapshot is a file or a folder of files with this ending.
_SNAPSHOT = r"^(.*?\.parquet)(?:/|$)"
#: The last day in a path, as YYYYMMDD or YYYY-MM-DD.
_DAY = r"^.*(?<![0-9])([0-9]{4})-?([0-9]{2})-?([0-9]{2})(?![0-9])"
#: Files whose column names and types are looked up at the same time.
LOOKUPS = 16


def find_snapshots(spark: SparkSession, root: str, prefix: str, pattern: str) -> DataFrame:
    """``(path, snapshot, run_date)`` of every file of the snapshots under
    ``root`` whose own path starts with ``prefix`` and contains a match of the
    regular expression ``pattern``; both are case-sensitive."""
    found = find_files(spark, root, prefix).withColumn("snapshot", F.regexp_extract("relative", _SNAPSHOT, 1))
    day = F.concat_ws("-", *[F.regexp_extract("snapshot", _DAY, i) for i in (1, 2, 3)])
    return found.where((F.col("snapshot") != "") & F.col("snapshot").rlike(pattern)).select(
        "path", "snapshot", F.try_to_date(day, "yyyy-MM-dd").alias("run_date")
    )


def validate_files(
    spark: SparkSession, rules: list[quality.Rule], root: str, prefix: str = "refined/", pattern: str = r"incidents\.parquet", raise_on_failure: bool = True
) -> DataFrame:
    """Check every file of the found snapshots against every rule.

    One row per rule: how many ``snapshots`` were found, the run dates whose
    snapshot fails the rule, and for null rules the counted values and nulls of
    all of them. Results are stored under ``<root>/file_validation`` first; then
    a failed rule raises, unless ``raise_on_failure`` is false.

    Column names and types come from each file's footer. Files that agree in
    them, normally all, are read together in one pass.
    """
    files = find_snapshots(spark, root, prefix, pattern).collect()
    read = spark.read.option("recursiveFileLookup", "true")
    with ThreadPoolExecutor(LOOKUPS) as pool:
        schemas = list(pool.map(lambda f: read.parquet(f.path).schema, files))
    alike = defaultdict(list)
    for file, schema in zip(files, schemas):
        alike[schema.json()].append((file, schema))
    results = spark.createDataFrame([], f"_path string, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in quality.RESULT_SCHEMA)}")
    for group in alike.values():
        # The data may have a column of any name, so only the path is added.
        rows = spark.read.schema(group[0][1]).option("recursiveFileLookup", "true").parquet(*[f.path for f, _ in group])
        paths = spark.createDataFrame([(f.path,) for f, _ in group], "_path string")
        checked = rows.select("*", F.col("_metadata.file_path").alias("_path"))
        results = results.unionByName(quality.validate(checked, rules, group_by=["_path"], groups=paths))
    places = spark.createDataFrame([(f.path, f.snapshot, f.run_date) for f in files], "_path string, snapshot string, run_date date")
    failed = ~F.coalesce("success", F.lit(False))
    per_rule = results.join(places, "_path").groupBy("rule_id").agg(
        F.array_sort(F.collect_set(F.when(failed, F.col("run_date")))).alias("failed_run_dates"),
        F.sum("element_count").alias("element_count"), F.sum("unexpected_count").alias("unexpected_count"), F.bool_and(~failed).alias("success"),
    )
    suite = spark.createDataFrame([(r.rule_id, r.rule_type, r.column_name) for r in rules], "rule_id bigint, rule_type string, column_name string")
    nulls = F.col("rule_type") == quality.NOT_NULL
    out = suite.join(per_rule, "rule_id", "left").select(
        "rule_id", "rule_type", "column_name", F.lit(len({f.snapshot for f in files})).alias("snapshots"),
        F.coalesce("failed_run_dates", F.array().cast("array<date>")).alias("failed_run_dates"),
        *[F.when(nulls, F.coalesce(c, F.lit(0))).alias(c) for c in ("element_count", "unexpected_count")],
        F.coalesce("success", F.lit(True)).alias("success"),
    )
    path = f"{root}/file_validation/run_id={uuid.uuid4().hex}"
    out.coalesce(1).write.parquet(path)
    stored = spark.read.parquet(path)
    if raise_on_failure:
        quality.gate(stored)
    return stored
