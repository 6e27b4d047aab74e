"""Operators that prepare web pages, texts and embeddings for training language models."""
