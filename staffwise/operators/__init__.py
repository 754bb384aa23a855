"""Generic DataFrame operators: they take column names, not HR vocabulary."""
