"""Column expressions that use only built-in Spark functions and support code generation."""
