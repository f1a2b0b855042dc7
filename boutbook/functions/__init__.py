"""Reusable column expressions that define the domain rules."""
