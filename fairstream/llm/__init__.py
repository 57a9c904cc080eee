"""Corpus preprocessing for language-model training: extract, filter, deduplicate, tokenize.

Operators take a DataFrame with ``doc_id bigint`` and ``text string`` (or ``html`` for web pages).
Unless documented otherwise, they return the input with output columns added. Existing columns
with the same names are replaced, and all other columns pass through regardless of their names.
Nothing else in the library depends on this subpackage.
"""
