"""Column expressions: keyed hashing, exact rounding, tokenizers, HTML fields, UTM, grid moves."""
