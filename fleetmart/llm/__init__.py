"""Operators that turn a raw text corpus into training data: filtering, deduplication, sharding and tokenization.

Documents are rows with a bigint `doc_id` and a string `text`. All operators handle edge cases the same way:

- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. A pass-through column is overwritten by an output column of the same name.
- Row-level operators keep every row. Cross-document operators first apply `corpus.deduplicate_by_doc_id`, which
  drops rows with a null id and keeps one row per id.
"""
