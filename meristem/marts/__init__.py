"""Reporting marts for daily growth, channel performance and repeat purchases."""
