"""Operators that prepare a text corpus for training language models.

Nothing else in tickloom depends on this package. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- an output column replaces an input column of the same name, and no other names can collide.
"""
