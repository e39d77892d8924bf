"""Structured Streaming forms of the window and unified tables, and the jobs that keep tables current."""
