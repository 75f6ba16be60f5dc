"""Column functions: hashing, content addresses, reward schedule, kind aliases."""
