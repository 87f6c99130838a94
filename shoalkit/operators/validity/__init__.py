"""Cluster validity scores, which measure how well a labeling separates its clusters."""
