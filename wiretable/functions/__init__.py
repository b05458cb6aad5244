"""Submodules: urls, text, typed, headers and outcomes column expressions."""
