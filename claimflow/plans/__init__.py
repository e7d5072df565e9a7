"""The clinical pipeline, built from the general operators."""
