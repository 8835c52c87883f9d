"""Corpus preparation for language-model training data, on Spark DataFrames.

Each module holds one operator as plain functions from DataFrame to DataFrame;
``queries`` applies every operator to a whole table. Nothing else in the library
imports this subpackage.
"""
