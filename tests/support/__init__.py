"""Helpers for building test data and computing expected job results without Spark."""
