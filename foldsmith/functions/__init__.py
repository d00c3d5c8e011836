"""Column expressions. All use Spark built-in functions and run without Python workers."""
