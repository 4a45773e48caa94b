"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs with their declared schemas, runs the
operators and returns the result as a lazy DataFrame. Jobs that must also
persist results write below ``spark.checkpoint.dir``.
"""
