"""Structured Streaming jobs over arriving readings and feed uploads."""
