"""Structured Streaming jobs that update stored tables as files arrive, with exactly-once semantics across restarts."""
