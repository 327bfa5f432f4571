"""Column expressions shared by the operators. Everything here runs in the JVM.

Building a large expression takes thousands of calls from Python into the JVM. Expressions are
immutable, so modules that reuse one across epochs or micro-batches memoize it with ``functools.cache``.
"""
