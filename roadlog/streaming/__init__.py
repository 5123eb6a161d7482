"""Structured Streaming jobs over a folder of landed lines.

The source is a folder that receives landed-line files (Parquet with the raw
layer's columns) as landings happen. Every job keeps its progress in a
checkpoint folder, so a stop and restart resumes where it left off; sinks are
either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writes keyed by batch id, which a replayed batch overwrites.
"""
