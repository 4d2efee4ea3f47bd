"""Analyses and jobs composed from the operators."""
