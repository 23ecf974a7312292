"""Spatial operators for boundaries and points."""
