"""Data quality: the column tests that gate a build, and audits of the payloads and the feed."""
