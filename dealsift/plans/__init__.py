"""Restartable batch jobs: each takes its inputs as DataFrames and commits its outputs."""
