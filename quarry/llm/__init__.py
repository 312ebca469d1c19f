"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to a ``documents`` table
(``doc_id, text, lang, source, n_chars``). Nothing outside this package imports it.
"""
