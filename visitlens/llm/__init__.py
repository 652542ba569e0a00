"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. Nothing else in the library depends on this subpackage.
"""
