"""Operators that prepare text corpora, embeddings and URLs for model training."""
