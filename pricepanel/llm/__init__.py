"""Prepare text corpora for training language models: filter, deduplicate, mix and pack.

Nothing else in the library imports this subpackage. ``queries`` applies each operator to a
directory of tables. A *document* is a row with an integer ``doc_id`` and a ``text``; unless an
operator specifies otherwise, its *words* are the tokens separated by ASCII whitespace.
"""
