"""Preparing text corpora for model training.

Each module holds one operator on DataFrames and, below it, the job that
applies it to the stored tables. The modules do not depend on each other.
"""
