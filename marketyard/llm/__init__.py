"""Operators that prepare text corpora for training language models. `jobs` applies them to a directory of tables."""
