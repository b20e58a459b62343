"""Column expressions built from Spark's built-in functions (JVM side, codegen friendly)."""

from sparkmine.functions.keys import hash_uniform, hash_normal, natural_sort_key

__all__ = ["hash_uniform", "hash_normal", "natural_sort_key"]
