"""Herdline prepares live-animal trade, farm census and boundary data for analysis on Spark."""

__version__ = "0.1.0"
