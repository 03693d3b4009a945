"""Operators and a pipeline that prepare text corpora for language-model training."""
