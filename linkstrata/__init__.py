"""Build yearly snapshots, link graphs and rankings from the edit history of linked pages."""
