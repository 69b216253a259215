"""Column expressions that run in the JVM and are independent of the session time zone.

Each step in building an expression is a JVM call, and streaming jobs rebuild their plans for every
micro-batch. Large static expressions are therefore cached, here and in the other packages.
"""
