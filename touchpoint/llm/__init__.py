"""Preparation of text, page and embedding tables for training language models.

Each module holds one operator with a general interface, and a report
function taking ``(spark, folder)`` that applies it to a whole table.
"""
