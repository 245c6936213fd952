"""Column expressions: strict JSON access, time parsing, numeric helpers."""
