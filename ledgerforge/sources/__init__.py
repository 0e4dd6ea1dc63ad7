"""Readers for raw books, upload folders and remote catalogs."""

from ledgerforge.sources.books import Books, read_books

__all__ = ["Books", "read_books"]
