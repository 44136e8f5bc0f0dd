"""Text preprocessing for language model training: filtering, deduplication, redaction, encoding.

Each operator has its own module and works on any DataFrame with the required columns. `jobs`
applies them to the tables in an input directory. Nothing else in wardflow depends on this package.
"""
