"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

from importlib.resources import files

SIMILAR_DOCUMENTS = (files(__package__) / "sql/similar_documents.sql").read_text()
BOILERPLATE_LINES = (files(__package__) / "sql/boilerplate_lines.sql").read_text()
