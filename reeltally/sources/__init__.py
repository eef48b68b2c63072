"""Table definitions, file formats and warehouse storage."""
