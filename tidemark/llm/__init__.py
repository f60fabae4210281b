"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator (license scans, packing, token files,
decontamination, toxicity, line, near, passage and embedding dedup, personal
data) and the ready query that applies it to a folder of tables.
"""
