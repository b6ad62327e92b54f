"""Runnable jobs composed from the operators, each over a folder of stored tables."""
