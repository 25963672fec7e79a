"""Operators that turn a large document corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that annotate or filter them
preserve all other columns, regardless of name; an output column overwrites an input column of the
same name. ``queries`` applies each operator to the tables in a data folder.
"""
