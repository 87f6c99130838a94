"""Schema-agnostic DataFrame operators. Column names are always passed as parameters."""
