"""Structured Streaming jobs: keep the clean loan table and the application
tables current as files arrive, surviving stops and restarts."""
