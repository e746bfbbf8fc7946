"""Readers and writers: input tables, XML exports, reports, graph files and keyed tables."""
