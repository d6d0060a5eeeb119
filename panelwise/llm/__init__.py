"""Preparation of text corpora and embeddings for language-model training.

Near-duplicate removal, quality and toxicity scores, secret scans, token
files, source mixing, packing and exact vector search, each as a Spark job.
Nothing else in the library imports this package.
"""
