"""Data quality rules, the quality gate, cleaning, and audits for issues the gate does not catch."""
