"""Corpus preparation: jobs that turn stored documents, pages and vectors into training data."""
