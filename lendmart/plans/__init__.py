"""End-to-end data mart refresh pipelines, from input tables to daily reports."""
