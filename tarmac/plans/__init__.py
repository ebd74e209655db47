"""End-to-end models and jobs, each a function of DataFrames or of a data folder."""
