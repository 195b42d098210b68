"""Readers for the catalogue, from Parquet folders or a relational database."""
