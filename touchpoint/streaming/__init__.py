"""Structured Streaming jobs over arriving visit, lead and spend files."""
