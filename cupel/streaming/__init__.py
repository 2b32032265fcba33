"""Structured Streaming jobs. Each processes available data, stops, and resumes on the next call."""
