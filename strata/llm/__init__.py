"""Jobs that prepare text for training language models: quality, duplicates, leaks, personal
data, toxicity, chat formatting, tokens and language-model scores.

Each module holds one operator with its own interface; `strata.llm.jobs` holds the thin
(spark, folder) -> DataFrame functions over the documents table.
"""
