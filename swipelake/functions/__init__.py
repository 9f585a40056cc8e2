"""Column expressions that use only built-in Spark functions, so they run inside the JVM.

None of them depends on the session time zone or ANSI mode.
"""
