"""The daily short-call availability pipeline, its enrichments, audits and publishing."""
