"""Readers for the telemetry tables and streams."""
