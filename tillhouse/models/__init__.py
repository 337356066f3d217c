"""Warehouse models, each defined as a pure function of DataFrames."""
