"""Plans of traitlens."""
