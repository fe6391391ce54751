"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns. All of them treat null text
as empty, process each text in full, ignore other columns regardless of name, and return an empty
result for empty input. Nothing else in the library depends on this package.
"""
