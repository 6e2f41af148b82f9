"""Structured Streaming jobs. Each resumes from its job folder with exactly-once semantics."""
