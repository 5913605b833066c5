"""Behavioural reader segments: features, k-means, silhouettes and profiles."""
