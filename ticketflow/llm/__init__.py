"""Preparation of text corpora for language-model training: filters, duplicate removal, licence and
personal-data scans, quality rules, tokenization, mixing, chat formatting and sharding.

Every operator takes and returns DataFrames; ``queries`` applies each one to a folder of tables.
"""
