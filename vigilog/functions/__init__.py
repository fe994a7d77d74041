"""Column expressions that return null or false on invalid input, so bad records never fail a job."""
