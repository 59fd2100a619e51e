"""Structured Streaming loads of daily log files arriving in a watched folder."""

__all__ = []
