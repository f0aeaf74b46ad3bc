"""Column expressions shared by the operators: strict number parsing, tokenizers,
action classes, time slots and reply flattening."""
