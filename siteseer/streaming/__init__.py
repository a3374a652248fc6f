"""Structured Streaming entry points. Each maintains tables under an output folder and resumes from its checkpoint."""
