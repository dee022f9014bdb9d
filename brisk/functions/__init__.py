"""Column expressions. Everything here builds native Spark expressions, so it
stays inside whole-stage code generation; no Python runs per row."""
