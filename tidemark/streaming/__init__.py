"""Structured Streaming jobs that keep the clean bars, history, panel and loads current."""
