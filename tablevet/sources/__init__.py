"""Read DataFrames, landing tables, directories and large CSV exports as rows of strings."""
