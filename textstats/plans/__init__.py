"""End-to-end jobs: over DataFrames, over corpus folders and file to file."""
