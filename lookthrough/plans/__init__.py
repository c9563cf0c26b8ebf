"""The models and reports, each a function of DataFrames."""
