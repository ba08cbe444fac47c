"""Named jobs: each binds operators to stored tables and returns a DataFrame."""
