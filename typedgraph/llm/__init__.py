"""Text operators for preparing language-model training data.

Every module holds one operator with a general interface and, at its end,
a job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole
``documents`` table (``doc_id, text, lang, source, n_chars``).
"""
