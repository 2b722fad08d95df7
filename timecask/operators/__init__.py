"""Relational operators on keyed histories: newest version per key, as-of join, lookup, audit."""
