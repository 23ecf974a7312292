"""Cluster runtime utilities: scratch storage, optimiser hints and running Python on executors."""
