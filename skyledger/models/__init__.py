"""Statistical models fitted to stored measurements."""
