"""Operators that prepare text corpora for language-model training, each over whole tables."""
