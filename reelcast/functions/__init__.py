"""Column expressions: each takes Columns, returns a Column and runs inside the JVM."""
