"""Text operators for preparing language-model training data.

Each module holds one operator on a table of documents (``doc_id``, ``text``)
or web pages; :mod:`seqdex.llm.queries` applies them to a folder of tables.
"""
