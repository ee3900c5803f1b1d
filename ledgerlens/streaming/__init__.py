"""Structured Streaming jobs: clean events, daily active users, anomaly counts,
streaming loads and upserts of clean transactions."""
