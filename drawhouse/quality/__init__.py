"""Data quality: declarative rules, data mart invariants and source document audits."""
