"""Prepare a text corpus for training: filter, deduplicate, scrub, mix, tokenize and store it.

Operators take a DataFrame with a BIGINT ``doc_id`` column and a ``text`` column. Reporting operators
read only the columns they specify, and operators that filter or rewrite documents pass all other columns
through, so extra columns may have any name. Null text is treated as an empty string, documents are always
processed in full, and empty input produces an empty result.
"""
