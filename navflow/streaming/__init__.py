"""Structured Streaming services: tick decoding, valuation, NAV loading."""
