"""Reusable operators: ordered merges and graph traversals over DataFrames."""
