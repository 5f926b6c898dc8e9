"""Tournament statistics: six raw feeds through bronze, silver and gold tables."""
