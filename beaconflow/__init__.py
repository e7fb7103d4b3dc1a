"""beaconflow: warehouse-first product analytics on Spark.

Raw tracking calls (landed API requests, keyed stream records, or the
browser actions that produce them) are validated, enriched and loaded into
day-partitioned ``events`` and ``identifies`` tables whose ``events`` schema
widens as new custom properties appear. Batch and Structured Streaming jobs
share the same DataFrame functions; reports are plain DataFrame plans over
the loaded tables.
"""

__version__ = "0.1.0"
