"""Operators that prepare text, web pages, vectors and conversations for training language models."""
