"""Analyses on top of the models: cohorts, retention, customers, attribution and sketches."""
