"""Preparation of text corpora: filtering, de-duplication, search, mixing and packing."""
