"""Column expressions for text, timestamps, JSON and secrets. All of them run inside the JVM."""
