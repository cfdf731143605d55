"""Change data capture (CDC) queries for the users table."""
