"""Text preprocessing for language-model training: filtering, deduplication, scanning and sequence packing.

Documents are rows with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
