"""Algorithms on the yearly link graphs.

Pages are ``(revision_year, id)`` rows and links are ``(revision_year, src, dst)`` rows. The year
is part of every key, so one sequence of Spark jobs processes all years together.
"""
