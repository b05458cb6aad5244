"""Streaming versions of the call jobs and reply reports."""
