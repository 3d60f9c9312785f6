"""Whole jobs and reports.  Each public job takes a SparkSession and the
folder holding the source tables, plus its own parameters, and returns a
lazy DataFrame."""
