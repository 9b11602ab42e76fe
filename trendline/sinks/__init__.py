"""Sinks for leaderboards and feed archives."""
