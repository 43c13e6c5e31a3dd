"""Preparing text corpora for language-model training with Spark.

Every operator takes a table of documents and returns one, so the steps can be
chained. Text is always processed whole, and a word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
