"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archives.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they
specify, so other columns may have any name. The rest of the library does not depend on this package.
"""
