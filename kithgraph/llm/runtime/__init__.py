"""Spark utilities for the corpus operators: Arrow tasks, text join keys, duplicate key detection and prefix sums."""
