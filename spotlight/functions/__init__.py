"""Column expressions: name and title keys, similarity scores, JSON fields, ids and dates."""
