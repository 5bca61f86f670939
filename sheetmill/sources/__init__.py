"""Ingestion of job files, portal pages and downloads into worksheet rows."""
