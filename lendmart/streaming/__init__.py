"""Structured Streaming jobs over files of loans and loan changes.

Loans arrive weeks late and some are dated years in the future, so no job sets a watermark: it would
drop valid loans. Where possible, state that grows with loan volume is persisted in tables.
"""
