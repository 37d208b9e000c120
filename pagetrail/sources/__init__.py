"""Reading the input tables, parsing raw lines and markup, and writing results safely."""
