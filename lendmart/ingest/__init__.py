"""Data ingestion: source system snapshots, bulk loads and catalogue deliveries."""
