"""Comparisons and checks that take tables and return DataFrames."""
