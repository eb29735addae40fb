"""Distributed building blocks that take DataFrames and return DataFrames."""
