"""Preparing text and vector tables as training data for language models."""
