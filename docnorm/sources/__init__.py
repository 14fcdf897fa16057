"""Readers for document collections."""

from docnorm.sources.documents import in_range, in_window, read_collection, read_documents, with_instant

__all__ = ["in_range", "in_window", "read_collection", "read_documents", "with_instant"]
