"""Structured Streaming upkeep of the trade history from landed pages."""
