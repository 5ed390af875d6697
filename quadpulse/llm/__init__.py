"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer `doc_id` and a `text`; vector operators take one
with an integer `vec_id` and an `embedding`. Null text is treated as an empty string throughout.
"""
