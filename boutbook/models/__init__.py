"""Models trained on the match tables."""
