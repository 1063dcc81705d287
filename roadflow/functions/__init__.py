"""Column expressions. All use Spark built-in functions and run in the JVM."""
