"""DataFrame operators, each a lazy function from DataFrame to DataFrame."""
