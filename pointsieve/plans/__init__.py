"""Cleaning runs and jobs built from the operators."""
