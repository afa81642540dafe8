"""Column expressions for local time, JSON parsing, document schemas, geometry and meteorology."""
