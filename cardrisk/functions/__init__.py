"""Column expressions: parsing, calendar parts, distances and message encoding.

Every function here returns a built-in Spark ``Column`` so that it runs inside
whole-stage code generation and works the same on batches and streams.
"""
