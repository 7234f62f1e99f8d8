"""Preparing text corpora and conversations for language-model training.

Each module holds one operator over DataFrames; ``plans`` applies them to a
folder of stored tables.
"""
