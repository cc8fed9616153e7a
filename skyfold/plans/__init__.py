"""Jobs composed from the operators. Each ``run_*`` takes (spark, data_dir, ...) and returns a DataFrame."""
