"""Operators that prepare text corpora for training language models, each over a table of documents."""
