"""Inputs (declared schemas, table bundle) and outputs (report sinks)."""
