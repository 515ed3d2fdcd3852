"""Structured Streaming jobs: the live status timeline and posted-shift counts."""
