"""Named jobs: each reads a folder of tables and returns (or writes) one result."""
