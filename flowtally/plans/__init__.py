"""Query execution helpers: lineage truncation, size estimates and concurrent actions."""
