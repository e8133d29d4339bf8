"""Column-expression builders: safe arithmetic, series windows and indicators."""
