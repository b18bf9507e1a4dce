"""Operators that turn a corpus of documents into language-model training data.

Each operator takes and returns DataFrames.  The modules hold one operator
each: language identification, line and near-duplicate removal, benchmark
contamination, tokenisation, token stores, quality and URL filters, secret
scans and tool-call formatting.  ``queries`` applies them to stored tables.
"""
