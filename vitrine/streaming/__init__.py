"""Structured Streaming jobs over raw feeds and API responses arriving as files.

Every job checkpoints its progress under the session's shared work folder
and writes each micro-batch idempotently (a replayed batch replaces its own
output), so a restart neither loses nor repeats rows.
"""
