"""Preparing text corpora for language-model training: each module is one Spark job.

Every job takes DataFrames with the columns its docstring names, passes other
columns through, and never collects rows, groups or links to one process.
"""
