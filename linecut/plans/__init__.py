"""The jobs: each takes a session and the folder of the tables and returns a DataFrame."""
