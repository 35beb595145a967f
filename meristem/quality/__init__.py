"""Data quality checks, the pre-publish quality gate and cross-source reconciliation."""
