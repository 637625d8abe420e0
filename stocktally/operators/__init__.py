"""DataFrame operators of the counter job, usable on tables and streams."""
