"""tidewater: procurement and inbound-shipment delay analytics on Spark.

Every operator takes and returns DataFrames and runs as a Spark job; nothing
passes through the driver except model metadata and small control values.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
