"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null id;
- an added column overwrites any input column with the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
