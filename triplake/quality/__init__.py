"""Data quality audits for the feeds and reconciliation checks between lake layers."""
