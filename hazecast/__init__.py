"""Feature tables, training and 24-hour PM2.5 forecasts for sensor networks, on Apache Spark."""

__version__ = "0.1.0"
