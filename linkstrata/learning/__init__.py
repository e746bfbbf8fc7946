"""Machine learning models trained on snapshot text and links."""
