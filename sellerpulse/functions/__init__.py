"""Column expressions: keys, parsing, country maps, ratios (see ``columns``)."""
