"""Text corpus preparation for language model training: cleaning, deduplication, scoring, mixing and encoding.

The operators take a table of documents with an integer ``doc_id`` and a ``text``, and share these conventions:

- A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
- Every row is a document, even if its id is null or duplicated. *Earlier* refers to id order, nulls last, with
  ties broken deterministically by content. A repeated row therefore counts as a duplicate of the preceding row.
- Texts are never truncated. An empty input produces an empty result with the usual schema.
- Other columns pass through regardless of name, unless a result column of the same name overwrites them.

Operators trigger Spark jobs eagerly and store intermediate tables under ``spark.checkpoint.dir``.
"""
