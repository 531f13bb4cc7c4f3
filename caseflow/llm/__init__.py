"""Preparing text corpora for language-model training: filtering, de-duplication,
decontamination, personal-data detection, archives, fingerprints and tokenisation.

Each module holds one operator with a general interface over DataFrames and one
job ``(spark, tables_dir)`` that applies it to the corpus tables.
"""
