"""Operators for preparing text corpora: filtering, near duplicates, licences,
personal data, language, mixing and token storage.

Every operator takes a DataFrame of documents with at least ``doc_id`` and
``text``; further columns are left alone.
"""
