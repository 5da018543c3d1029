"""Structured Streaming jobs: the event log counted by hour as it arrives, and the newest session
per student and test kept current as exports arrive."""
