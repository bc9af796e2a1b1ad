"""Operators that prepare text, chat and vector corpora for model training.

Every operator is a function from DataFrames to a DataFrame; ``queries``
applies them to the tables of one folder. Nothing else in the library
imports this subpackage.
"""
