"""Metric layer: a fixed set of requests, their results, and intent classification of questions."""
