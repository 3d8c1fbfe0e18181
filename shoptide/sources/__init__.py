"""Declared schemas, table scans, message sources and sinks."""
