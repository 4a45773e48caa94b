"""Utility-billing analytics on Spark.

Prices metered consumption in exact decimals, builds debt statements and
payment histories for every apartment at once, answers whole queues of client
requests, settles payments exactly once and checks the ledger's integrity.
Everything runs as DataFrame, Spark SQL or Structured Streaming jobs.
"""

__version__ = "0.1.0"
