"""Incremental table updates from change data capture (CDC) feeds, without a full re-extract."""
