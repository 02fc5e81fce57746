"""Data quality rules, quality gates that enforce them, and audits for issues the rules miss."""
