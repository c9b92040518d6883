"""Staging layer, star schema, the two aggregate marts and their reports."""
