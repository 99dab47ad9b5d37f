"""Data quality checks for the models, raw feed profiling, and row-level evidence for each defect."""
