"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, null text is treated as empty, text is never truncated, every input row produces a result
(including duplicates and rows without an id), and empty input produces empty output. Other columns
are never read, but are overwritten if they share a name with an output column.

Tasks process blocks of bounded size, but a row cannot be split. A text larger than one block needs
memory proportional to its length: a few times its size for operators that read it in chunks, and
10 to 20 times for operators that load all of its words at once.
"""
