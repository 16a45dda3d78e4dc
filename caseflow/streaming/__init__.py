"""Structured Streaming jobs that recover from restarts without losing or duplicating rows."""
