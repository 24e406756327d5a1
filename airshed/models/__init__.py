"""Models trained on the monitoring network's data using Spark aggregations and Spark ML."""
