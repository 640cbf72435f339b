"""Operators that prepare text for training language models.

Each module holds one operator and the function of (spark, folder) that
applies it to a folder of Parquet tables.
"""
