"""Training-data operators over a corpus of documents.

Each module holds one operator as a function from DataFrames to a DataFrame
and a ``run_<name>(spark, data_dir)`` wrapper that applies it to the corpus
tables of a folder. Nothing outside this subpackage imports it.
"""
