"""Whole jobs built from the operators: the daily run, backfills and rebuilds,
and the named queries that read a folder of tables."""
