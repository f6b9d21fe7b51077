"""Front desk lookups, each exposing one step of a procedure as a standalone query."""
