"""Training-data operators: search, de-identification, tokenization, language
and quality scoring, source mixing, licence scans and near-duplicate removal.

Each module holds one operator over DataFrames with its general interface and
a ``*_job(spark, folder)`` form that reads the Parquet tables of one folder.
Nothing outside this subpackage imports it.
"""
