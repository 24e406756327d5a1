"""Predefined queries over a directory of input tables. Each is a function taking `(spark, data_dir)`.

Queries that run a job store its tables and topics in a scratch directory under `spark.checkpoint.dir` and return
the output the job wrote there.
"""
