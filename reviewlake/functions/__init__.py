"""Column-expression builders: rule-driven field pruning of nested records."""
