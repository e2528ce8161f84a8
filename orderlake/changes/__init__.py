"""Change data capture (CDC): apply change feeds to stored tables and derive change history."""
