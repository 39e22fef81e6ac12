"""Named jobs: each takes (spark, tables_dir) and returns the DataFrame of one result."""
