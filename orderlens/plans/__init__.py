"""Jobs of (spark, dataset_root) that read the raw tables and run the operators."""
