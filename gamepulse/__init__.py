"""gamepulse: player telemetry KPIs, data quality and table operators on Spark."""

__version__ = "0.1.0"
