"""Operators for preparing text corpora: counting and encoding tokens, finding repeated
passages, lines and documents, judging quality, searching vectors, and sharding.

Every operator takes DataFrames and column names and returns a DataFrame.  ``queries``
applies them to the tables of an input folder with production parameters.
"""
