"""Reports over the athlete, match and performance tables."""
