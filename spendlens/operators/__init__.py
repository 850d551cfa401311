"""Reusable DataFrame operators: newest row per key, keyed merges, validity
expansion, one-row attachments, data checks and report-table operators."""
