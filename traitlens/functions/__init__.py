"""Functions of traitlens."""
