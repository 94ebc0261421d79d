"""Training-data operators: tokenising, packing, filtering, deduplication, search and archives.

Every operator takes and returns DataFrames and works on whole texts. An input
column that has the name of an output column is replaced by it; other columns
are passed through.
"""
