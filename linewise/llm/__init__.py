"""Preparing text corpora for language-model training.

Each module holds one operator; ``queries`` applies them to whole data sets.
Nothing else in the library imports this subpackage.
"""
