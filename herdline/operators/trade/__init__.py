"""Operators for trade records and the monthly time series derived from them."""
