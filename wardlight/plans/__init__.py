"""The semantic layer: roles, datasets and measures, each declared once and expanded into Spark plans."""
