"""Structured Streaming jobs: the live alert job over landing message files and raw lines."""
