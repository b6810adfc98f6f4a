"""Jobs: ingest, features, model, reports and what-if scoring."""
