"""Streaming of traitlens."""
