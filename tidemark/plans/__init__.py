"""The jobs over the loan tables; each takes a session and the folder holding the tables."""
