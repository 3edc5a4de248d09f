"""Hospital capacity analytics on Spark: from downloaded reports to indicators and profiles."""

__version__ = "0.1.0"
