"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames; the job functions of
``(spark, root)`` beside them apply it to the tables of a data root. Nothing
outside this package imports it.
"""
