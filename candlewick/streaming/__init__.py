"""Structured Streaming jobs: continuous trade ingest and live candles."""
