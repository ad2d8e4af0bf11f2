"""Preparing text corpora for language-model training, as Spark jobs over a
table of documents. Every operator takes a DataFrame and column names, reads
only the columns it is given, and returns its own columns."""
