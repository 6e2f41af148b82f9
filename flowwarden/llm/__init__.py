"""Text preprocessing for language-model training: filtering, deduplication, tokenization, layout.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``. A *word* is a run
of characters other than ASCII whitespace. Token IDs are stored in ``binary`` columns as little-endian
unsigned 32-bit integers, which ``numpy.frombuffer(ids, "<u4")`` reads without a copy.

Nothing else in the library depends on this package.
"""
