"""Operators that clean, deduplicate, check and pack text for language-model training.

Every operator takes and returns DataFrames. The functions taking
``(spark, data_dir)`` apply one operator to the ``documents`` table of a folder.
"""
