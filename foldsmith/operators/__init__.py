"""Reusable DataFrame transformations. Keys and inputs are parameters; the target column is always named `label`."""
