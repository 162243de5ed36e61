"""Whole jobs built from the operators: load, validate, pressing report and xG report."""
