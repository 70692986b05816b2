"""Query plans: each builds one lazy DataFrame from input DataFrames."""
