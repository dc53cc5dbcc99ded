"""Prepare text corpora for language model training: extract, filter, deduplicate and mix.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- The output has one row per input row, with the input columns plus the result columns. A result
  column replaces an input column of the same name; no other column is read or modified.
- Null text is treated as empty, and an empty input produces an empty output.
- Texts are processed in full. A task holds a size-limited batch, or a single oversized text.
- IDs may be null or duplicated. Rows with the same ID and text get the same result.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its tasks.
"""
