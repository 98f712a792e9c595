"""Traffic camera analytics on Spark: violation detection, plate recognition, registry updates and penalty notices."""

__version__ = "0.1.0"
