"""Runnable jobs: each reads a folder of lending tables and returns a DataFrame."""
