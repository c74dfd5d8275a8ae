"""Statistical models of search outcomes and volumes."""
