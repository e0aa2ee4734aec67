"""Structured Streaming jobs: prepared rows appended exactly once, running
word counts and daily outcome counts kept in keyed result tables."""
