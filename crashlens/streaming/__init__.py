"""Structured Streaming versions of the crash answers (see ``jobs``)."""
