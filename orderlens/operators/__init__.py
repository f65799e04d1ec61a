"""DataFrame -> DataFrame operators: cleaning, quality checks and business figures."""
