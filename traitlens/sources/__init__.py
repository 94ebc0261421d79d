"""Sources of traitlens."""
