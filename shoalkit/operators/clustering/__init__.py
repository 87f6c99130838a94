"""The eight clustering algorithms."""
