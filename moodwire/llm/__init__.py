"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its docstring says otherwise:

* null text is treated as an empty string;
* null ``doc_id`` values sort last;
* duplicate input rows produce duplicate output rows;
* other columns pass through, unless overwritten by an output column of the same name;
* empty input produces an empty result with the usual schema.

Words, lines and shingles are compared by 64-bit hashes. The only memory requirement is that each
document fits in a single task's memory.
"""
