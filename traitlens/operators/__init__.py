"""Operators of traitlens."""
