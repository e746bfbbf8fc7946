"""Cluster runtime utilities: shared scratch storage and skew handling."""
