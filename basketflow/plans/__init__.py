"""The jobs: each module turns source or layer DataFrames into one family of tables."""
