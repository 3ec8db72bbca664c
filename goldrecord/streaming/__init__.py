"""Keeping the master current from feed files read as streams."""
