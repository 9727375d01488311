"""Ratings, graph metrics, similarity and predictions."""
