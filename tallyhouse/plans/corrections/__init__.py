"""Apply the batting change feed to stored tables. Each message is a complete new version of a batting line."""
