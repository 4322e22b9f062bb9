"""End-to-end jobs that take DataFrames and an output folder and are safe to rerun after an interruption."""
