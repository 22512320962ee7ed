"""Reusable DataFrame operators. They take and return DataFrames and are independent of where data is stored."""
