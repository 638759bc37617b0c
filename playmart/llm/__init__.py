"""Operators for preparing text corpora: de-duplication, fingerprints, packing, privacy, quality, extraction, search."""
