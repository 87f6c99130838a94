"""Structured Streaming jobs. Each resumes from the checkpoint in its output directory."""
