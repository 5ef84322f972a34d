"""Readers: the survey's parquet tables and its raw text and FITS inputs."""
