"""Boosted direction models: fitting, scoring, validation and export."""
