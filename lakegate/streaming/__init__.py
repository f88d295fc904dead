"""Structured Streaming jobs. Every query keeps its progress in a checkpoint folder, so a
stopped run resumes without loss or duplicates."""
