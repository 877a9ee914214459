"""Structured Streaming versions of the readings import and its rollups."""
