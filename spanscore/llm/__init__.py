"""Preparing text for training language models.

Each module holds one operator with its own general interface, and the job
that applies it to a whole table: URL rules, chat formatting, license and
secret scans, near-duplicate groups, benchmark decontamination, toxicity
scores, language-model scores, vector search and mixing of sources.
"""
