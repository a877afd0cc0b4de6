"""Preparation of language-model training data: cleaning, deduplication, scanning and packing.

Every operator takes and returns DataFrames. ``queries`` holds ready-made jobs
over the standard tables (documents, pages, conversations, embeddings).
"""
