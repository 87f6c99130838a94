"""Linear, kernel and neighbour-graph dimensionality reduction."""
