"""Preparing text corpora for language models: removing copies and unwanted
documents, finding personal data, scoring, tokenizing and packing.

Operators take and return DataFrames or columns. Work inside Python tasks
runs on whole Arrow columns and needs pyarrow, numpy, regex, xxhash and
tokenizers on the executors; this package itself travels with the job."""
