"""DataFrame -> DataFrame operators of the analyses, ingest and scoring jobs."""
