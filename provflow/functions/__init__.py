"""Column expressions: tokenizers, node ids and id predicates."""
