"""Reading collections and splitting them into key ranges."""
