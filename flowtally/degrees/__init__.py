"""Degree analysis of large directed graphs, from raw edge-list files or an edge table."""
