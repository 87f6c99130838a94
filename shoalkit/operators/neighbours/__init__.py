"""Neighbour search over spatial tiles, and the graphs built from it."""
