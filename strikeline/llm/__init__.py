"""Prepare text corpora for language-model training: cleaning, deduplication, mixing, scoring, tokenising, storage.

Operators take and return DataFrames with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- each input row produces one output row, so duplicates are preserved and empty input gives empty output;
- ids may be null or duplicated, and null text is treated as an empty string;
- texts are processed whole, so a task needs memory of up to about 25 times the size of the longest text;
- other columns pass through, except that a result column replaces an input column of the same name.

Some operators read their input more than once, so it must be deterministic.
Nothing else in the library depends on this package.
"""
