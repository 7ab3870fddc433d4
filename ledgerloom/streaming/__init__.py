"""Streaming and incremental jobs with restartable progress."""
