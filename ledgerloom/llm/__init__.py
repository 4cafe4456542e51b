"""Operators for preparing training corpora: scoring, de-duplication, mixing and packing of documents."""
