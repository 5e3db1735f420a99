"""Column expressions: TSV parsing, JSON coding, reproducible hashes and UTC time keys."""
