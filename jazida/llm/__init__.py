"""Text preprocessing for language model training: filtering, deduplication, scanning and encoding.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Reporting operators return ``doc_id`` and their own output columns, ignoring all others. Operators
that filter or rewrite documents preserve the input columns, regardless of their names. Null ids
are passed through, and empty input produces empty output.
"""
