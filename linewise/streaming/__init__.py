"""Streaming variants of the jobs: files arrive in a landing folder over time."""
