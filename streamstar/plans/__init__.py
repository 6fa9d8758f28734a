"""Warehouse plans: dimensions, fact, enrichment, reports and diagnostics."""
