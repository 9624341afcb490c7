"""Declared input schemas, readers and table writers."""
