"""Prepare a text corpus for language model training: filter, deduplicate, mix and tokenize.

Document operators require the columns `doc_id` (an integer) and `text`. Unless documented
otherwise, each operator returns one row per input row with its output columns appended. Extra
columns pass through, but are replaced if they share a name with an output column. Null text is
treated as empty, and `doc_id` may be null or duplicated.
"""
