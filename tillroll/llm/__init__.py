"""Operators that prepare text for training language models, each over Spark DataFrames."""
