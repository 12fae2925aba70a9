"""Exact Jaccard self-join of documents on word shingles, using PartEnum signatures.

`sets` converts texts to distinct shingle sets, `partenum` generates signatures that similar sets
are guaranteed to share, and `join` verifies the candidates and clusters the documents.
"""
