"""Reading and writing the lending tables."""
