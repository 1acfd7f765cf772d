"""Column expressions. Every helper returns a ``Column`` that runs inside the JVM."""
