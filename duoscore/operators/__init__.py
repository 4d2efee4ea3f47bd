"""Column-agnostic DataFrame operators (DataFrame in, DataFrame out, all lazy)."""
