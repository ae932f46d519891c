"""Cluster runtime utilities: shared storage, size checks and concurrent actions."""
