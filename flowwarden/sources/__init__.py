"""Data sources and sinks: tables, day files, drop folders and topics."""
