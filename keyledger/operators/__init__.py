"""Operators over keyed logs: plain functions from DataFrames to a DataFrame."""
