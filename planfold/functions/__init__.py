"""Column expressions for text, numbers, months and labels. All run inside the JVM."""
