"""Parse saved provider feeds into typed, validated records and compute data quality metrics."""
