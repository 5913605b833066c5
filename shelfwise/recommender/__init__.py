"""Biased matrix factorization: training, scoring, evaluation and top-N retrieval."""
