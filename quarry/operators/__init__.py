"""Reusable DataFrame operators: relational, table maintenance, trips, graphs, ML and text."""
