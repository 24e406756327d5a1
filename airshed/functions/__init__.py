"""Row-level expressions shared by batch and streaming jobs.

Functions take and return Spark SQL expression strings, for use in `selectExpr`, `where` or
`pyspark.sql.functions.expr`. A string needs one JVM call, whereas a `Column` tree needs about ten per
node. Streaming jobs rebuild the plan for each micro-batch, so these calls are a large part of their latency.
"""
