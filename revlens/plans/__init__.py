"""Jobs over a table root: each takes (spark, root) and returns its result DataFrame."""
