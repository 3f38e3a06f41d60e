"""Column expressions: object keys, strict JSON, record typing and freshness."""
