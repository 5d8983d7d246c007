"""Text preparation for language model training: filtering, deduplication, anonymisation, mixing and tokenisation.

This subpackage uses the library's general helpers. Nothing else in the library depends on it.
"""
