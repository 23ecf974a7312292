"""Operators for agricultural census data."""
