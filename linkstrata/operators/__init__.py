"""DataFrame transformations for the revision, snapshot and link tables."""
