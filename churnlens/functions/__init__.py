"""Column-level helpers: date parsing, text normalisation and money formulas."""
