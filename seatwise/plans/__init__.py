"""Jobs over whole tables: reads, rule jobs, audits, snapshots and metrics.

Each job module offers DataFrame-level operators and a ``*_job(spark, root)``
entry that reads the tables under ``root`` and returns the result lazily.
"""
