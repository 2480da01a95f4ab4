"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator. Each takes a DataFrame and returns a DataFrame;
``plans.py`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
