"""Reusable DataFrame operators: allocation, merges, ranking, graphs, versions."""
