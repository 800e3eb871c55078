"""DataFrame-to-DataFrame operators. They accept raw feeds, which may contain duplicates."""
