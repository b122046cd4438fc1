"""Streaming jobs: fault events, daily energy and curtailment episodes from arriving files."""
