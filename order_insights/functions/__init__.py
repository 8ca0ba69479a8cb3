"""Column expressions. None of them reads a table or starts a job."""
