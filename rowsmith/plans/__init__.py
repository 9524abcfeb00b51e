"""Passenger jobs that compose the operators, take DataFrames and write to caller-supplied paths."""
