"""Schema-agnostic DataFrame operators and ML stages; columns are always passed as parameters."""
