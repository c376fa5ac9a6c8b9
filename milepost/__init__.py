"""Spark jobs for vehicle telemetry streams and research assistant logs."""

__version__ = "0.1.0"
