"""End-to-end jobs: each reads a tables folder and returns or writes its result."""
