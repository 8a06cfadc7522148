"""Operators that turn a corpus of documents into training data for language models.

Every operator is a function of DataFrames with a ``text`` column; jobs that
read the ``documents`` table take (spark, input folder). Intermediate tables
are written below ``spark.checkpoint.dir``, so a lost executor's work is read
back or redone from shared storage.
"""
