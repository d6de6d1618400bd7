"""Whole jobs.  Each job takes a SparkSession and the folder holding the
input tables, reads them with declared schemas and returns a DataFrame; jobs
that publish a table return it read back from storage."""
