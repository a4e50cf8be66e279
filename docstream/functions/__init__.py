"""Column expressions: XML and JSON conversion, ids, resource paths, words."""
