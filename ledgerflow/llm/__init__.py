"""Operators for preparing language-model training data: search, archives,
deduplication, tokenization, quality, language and packing.

Every operator takes DataFrames and the names of the columns it needs, reads no
other column, and returns a DataFrame. The functions taking ``(spark,
tables_dir)`` apply one operator to a whole table."""
