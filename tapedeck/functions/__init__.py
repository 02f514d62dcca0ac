"""Column expressions. All are built-ins that run in the JVM, whatever the session's time zone or ANSI mode."""
