"""Column expressions shared by the jobs. All are made of built-in functions and run in the JVM."""
