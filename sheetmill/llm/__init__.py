"""Prepare text corpora for training language models: filter, deduplicate, score, tokenize and shard.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- `doc_id` may be null or duplicated, and every input row gets its own result;
- added columns overwrite input columns of the same name, and all other columns pass through.
"""
