"""Report plans: each query reads the inputs from a folder and returns a DataFrame."""
