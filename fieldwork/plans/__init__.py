"""The analyses, one module per dataset: each query is a function of (spark, base_dir)
that reads the stored tables below ``base_dir`` and returns a DataFrame."""
