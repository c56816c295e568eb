"""General-purpose DataFrame operators that stay distributed under data skew."""
