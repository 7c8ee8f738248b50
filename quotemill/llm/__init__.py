"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

* Null text is treated as empty, and there is no limit on text length.
* Words are delimited by ASCII whitespace.
* Every row is processed and gets a result, including duplicate rows and null or duplicate ids.
  Results include `text_hash` to distinguish rows that share an id.
* Other columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual output schema.
"""
