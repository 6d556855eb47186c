"""Column expressions for text, dates and taxpayer numbers. All run inside the JVM."""
