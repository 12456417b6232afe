"""Column-expression builders: tokenisation patterns and vector arithmetic, all JVM-side."""
