"""DataFrame transformations that make up a data quality diagnosis."""
