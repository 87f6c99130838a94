"""Feature selection by variance, correlation, forest importance and mutual information."""
