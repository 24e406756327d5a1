"""City air-quality analytics on Apache Spark, in batch and streaming."""

from airshed.settings import Settings

__all__ = ["Settings"]
