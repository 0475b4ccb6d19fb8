"""The topic log and the Structured Streaming jobs that consume it."""
