"""Training data preparation for language models: filtering, deduplication and token files.

Text operators take a DataFrame with ``doc_id`` and ``text``; vector operators take one with
``vec_id`` and ``embedding``. The input is scanned more than once, so it should be materialized.
See ``inputs`` for how all operators handle invalid and edge-case rows.
"""
