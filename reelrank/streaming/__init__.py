"""Structured Streaming jobs. Each keeps a sink table up to date and recovers after a restart."""
