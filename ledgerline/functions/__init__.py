"""Column expressions shared by the operators: text, vocabularies and parsing."""
