"""Analyses, models, quality checks and recommendation rules over the report tables."""
